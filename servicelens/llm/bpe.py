"""Byte-level BPE encoding and decoding of whole string columns.

Equal words get equal tokens, so the distinct words of a block of texts are put into a
trie and each of its nodes, that is each shared beginning, is encoded once. A node only
needs the last token of its encoding: it is the one vocabulary entry that ends there and
may follow the last token of the node where it starts. Nodes are visited level by level,
all of a level in one array operation. Reading last tokens backwards gives the words' ids.

The merge rules decide whether two tokens may stand side by side: following both back
through the merges that made them, no rule may have joined them across their border first.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa

from servicelens.llm.wordhash import BASE, BASE_INVERSE, _power_table, text_chunks

#: Longer words, such as sentences without spaces, would make the trie deep. They are merged pair by pair.
TRIE_DEPTH = 32
#: Texts are encoded in blocks of about this many bytes, which bounds the arrays held at a time.
BLOCK_BYTES = 700_000
#: Words whose ids are kept for later blocks, at about 35 bytes each; beyond that the store starts anew.
KEPT_WORDS = 300_000
NEVER = np.int64(2**40)
SPACE, LETTER, NUMBER, OTHER = range(4)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _character_kinds() -> np.ndarray:
    """Kind of every code point, as the word pattern of byte-level BPE tells them apart."""
    major = {"L": LETTER, "N": NUMBER}
    kinds = np.array([major.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], dtype=np.uint8)
    kinds[WHITE_SPACE] = SPACE
    return kinds


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE vocabulary from a `tokenizers` JSON file.

    `encode` and `decode` agree with that library for add_special_tokens=False and
    skip_special_tokens=False: the text of a special token becomes its id.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"].encode(): t["id"] for t in spec.get("added_tokens", [])}
        n = 1 + max([*vocab.values(), *self.special.values()])
        self.tokens = [b""] * n
        for text, k in vocab.items():
            self.tokens[k] = bytes(letters[c] for c in text)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.made = np.full(n, -1, dtype=np.int64)  # number of the rule that makes a token
        self.left, self.right = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
        pairs, self.result = np.zeros(len(merges), dtype=np.int64), np.zeros(len(merges), dtype=np.int64)
        for rule, (a, b) in enumerate(merges):
            k, x, y = vocab[a + b], vocab[a], vocab[b]
            self.made[k], self.left[k], self.right[k] = rule, x, y
            pairs[rule], self.result[rule] = x << 20 | y, k
        self.rules = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rules]
        self.some_pair = np.zeros(1 << 20, dtype=bool)  # tells most absent pairs without a search
        self.some_pair[_slot(self.pairs)] = True
        ids = np.array([k for k, t in enumerate(self.tokens) if t], dtype=np.int64)
        flat = np.frombuffer(b"".join(self.tokens), dtype=np.uint8)
        ends = np.cumsum([0, *(len(self.tokens[k]) for k in ids)])
        hashes = _spans(_sums(flat), ends[:-1], ends[1:])
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], ids[order]
        self.some_token = np.zeros(1 << 20, dtype=bool)
        self.some_token[hashes >> np.uint64(44)] = True
        self.sizes = np.array([len(t) for t in self.tokens], dtype=np.int64)
        self.lengths = sorted({len(t) for t in self.tokens if t}, reverse=True)
        by_bytes = {t: k for k, t in enumerate(self.tokens) if t}
        self.single = np.array([by_bytes.get(bytes([b]), 0) for b in range(256)], dtype=np.int64)
        self.kinds = _character_kinds()
        self._forget()
        for content, k in self.special.items():
            self.tokens[k] = content

    def _rule(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of the rule that merges each pair, NEVER without one."""
        key = a << 20 | b
        rule = np.full(len(key), NEVER)
        some = np.flatnonzero(self.some_pair[_slot(key)])
        at = np.minimum(np.searchsorted(self.pairs, key[some]), len(self.pairs) - 1)
        rule[some] = np.where(self.pairs[at] == key[some], self.rules[at], NEVER)
        return rule

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.known_at = self.known_count = self.known_ids = np.zeros(0, dtype=np.int32)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, sums: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        """Encode the words that are not known yet and keep their ids by hash."""
        if len(self.known) > KEPT_WORDS:
            self._forget()
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            new = np.flatnonzero(self.known[at] != hashes)
            hashes, start, size = hashes[new], start[new], size[new]
        ids, count = self._encode_words(data, sums, start, size)
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        starts = len(self.known_ids) + np.cumsum(count) - count
        self.known = np.insert(self.known, at, hashes[order])
        self.known_at = np.insert(self.known_at, at, starts[order])
        self.known_count = np.insert(self.known_count, at, count[order])
        self.known_ids = np.concatenate([self.known_ids, ids.astype(np.int32)])

    def may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether the text of both tokens together is encoded as just these two."""
        result = np.ones(len(first), dtype=bool)
        at, a, b = np.arange(len(first)), first.copy(), second.copy()
        a_ends, b_ends = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(at):
            rule = self._rule(a, b)
            joined = (rule < a_ends) & (rule <= b_ends) & (rule < NEVER)
            result[at[joined]] = False
            born_a, born_b = self.made[a], self.made[b]
            go = ~joined & (np.maximum(born_a, born_b) >= 0)
            at, a, b, a_ends, b_ends, born_a, born_b = (x[go] for x in (at, a, b, a_ends, b_ends, born_a, born_b))
            undo_a = born_a > born_b
            a_ends, b_ends = np.where(undo_a, born_a, a_ends), np.where(undo_a, b_ends, born_b)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return result

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the words of the texts start, as the library's word pattern cuts them."""
        lead = (data & 0xC0) != 0x80
        ascii_only = bool(lead.all()) and not (data & 0x80).any()
        at = np.arange(len(data)) if ascii_only else np.flatnonzero(lead)
        code = data[at].astype(np.int64)
        if not ascii_only:
            wide = np.flatnonzero(code >= 0xC0)
            byte = lambda k: data[np.minimum(at[wide] + k, len(data) - 1)].astype(np.int64) & 0x3F
            first = code[wide]
            two, three = (first & 0x1F) << 6 | byte(1), (first & 0x0F) << 12 | byte(1) << 6 | byte(2)
            four = (first & 0x07) << 18 | byte(1) << 12 | byte(2) << 6 | byte(3)
            code[wide] = np.where(first < 0xE0, two, np.where(first < 0xF0, three, four))
        kind = self.kinds[code]
        fresh = np.zeros(len(at) + 3, dtype=bool)  # first character of a text; also set behind the end
        fresh[np.searchsorted(at, offsets)] = True
        fresh[len(at):] = True
        before, after = np.roll(kind, 1), np.roll(kind, -1)
        space = kind == SPACE
        last_space = space & (after != SPACE) & ~fresh[1 : len(at) + 1]
        start = np.where(space, (before != SPACE) | last_space, (kind != before) & (np.roll(code, 1) != 0x20)) | fresh[: len(at)]
        for quote in np.flatnonzero((code == 0x27) & start):
            for size, endings in ((2, "stmd"), (3, ("re", "ve", "ll"))):
                ending = "".join(map(chr, code[quote + 1 : quote + size]))
                if len(ending) == size - 1 and ending in endings and not fresh[quote + 1 : quote + size].any():
                    start[quote + 1] = False
                    start[quote + size : quote + size + 1] = True
        return at[start]

    def _encode_long(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of long words, one word after the other, and how many each has.

        All words are merged together: each step applies the first rule that fits anywhere, at all places at once.
        """
        ends = np.cumsum(size)
        at = np.repeat(start - (ends - size), size) + np.arange(int(size.sum()))
        token, word = self.single[data[at]], np.repeat(np.arange(len(size)), size)
        while True:
            # Merged tokens stay in place until few are left. `after` and `before` skip them.
            n = len(token)
            after, before = np.arange(1, n + 2), np.arange(-1, n)
            rule = np.full(n + 1, NEVER)  # of each token and the one after it; the last entry stands for none
            same = np.flatnonzero(word[1:] == word[:-1])
            rule[same] = self._rule(token[same], token[same + 1])
            token, alive, left = np.append(token, 0), np.ones(n, dtype=bool), n
            while left > n // 2 and (first := rule.min()) < NEVER:
                at = np.flatnonzero(rule == first)
                if len(at) > 1 and token[at[0]] == token[after[at[0]]]:
                    # In a row of equal tokens, every second pair overlaps the one before.
                    new_row = np.append(True, after[at[:-1]] != at[1:])
                    rank = np.arange(len(at))
                    at = at[(rank - np.maximum.accumulate(np.where(new_row, rank, 0))) % 2 == 0]
                gone = after[at]
                token[at], after[at], alive[gone], rule[gone] = self.result[first], after[gone], False, NEVER
                before[after[at]] = at
                left -= len(gone)
                for a in (at, before[at]):
                    b = after[a]
                    near = (a >= 0) & (b < n)
                    near[near] = word[a[near]] == word[b[near]]
                    rule[a[~near & (a >= 0)]] = NEVER
                    rule[a[near]] = self._rule(token[a[near]], token[b[near]])
            token, word = token[:n][alive], word[alive]
            if left > n // 2 or not n:
                return token, np.bincount(word, minlength=len(size))

    def _encode_words(self, data: np.ndarray, sums: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, one word after the other, and how many each has. Sizes must not rise."""
        base = np.cumsum(size) - size
        last = np.zeros(int(size.sum()), dtype=np.int64)  # last token of every beginning of every word
        node = np.zeros(len(size), dtype=np.int64)
        for depth in range(1, int(size.max(initial=0)) + 1):
            n = int(np.searchsorted(-size, -depth, side="right"))
            _, word, node_of = np.unique(node[:n] << 8 | data[start[:n] + depth - 1], return_index=True, return_inverse=True)
            node[:n] = node_of
            token, open_ = np.zeros(len(word), dtype=np.int64), np.arange(len(word))
            for length in self.lengths:
                if length > depth or not len(open_):
                    continue
                w = word[open_]
                end = start[w] + depth
                suffix = _spans(sums, end - length, end)
                hit = np.flatnonzero(self.some_token[suffix >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.hashes, suffix[hit]), len(self.hashes) - 1)
                real = self.hashes[at] == suffix[hit]
                hit, found = hit[real], self.ids[at[real]]
                if length < depth:
                    fits = self.may_follow(last[base[w[hit]] + depth - length - 1], found)
                    hit, found = hit[fits], found[fits]
                token[open_[hit]] = found
                open_ = np.delete(open_, hit)
            last[base[:n] + depth - 1] = token[node_of]
        steps, at, left = [], np.arange(len(size)), size.copy()
        while len(at):
            token = last[base[at] + left - 1]
            steps.append((at, token))
            left = left - self.sizes[token]
            at, left = at[left > 0], left[left > 0]
        count = np.zeros(len(size), dtype=np.int64)
        for at, _ in steps:
            count[at] += 1
        ids, place = np.zeros(int(count.sum()), dtype=np.int64), np.cumsum(count)
        for at, token in steps:
            place[at] -= 1
            ids[place[at]] = token
        return ids, count

    def encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, and where each text's ids start (one more at the end)."""
        if not len(data):
            return np.zeros(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int64)
        raw, spans = data.tobytes(), []
        for content, k in self.special.items():
            at = raw.find(content)
            while at >= 0:
                if offsets[np.searchsorted(offsets, at, side="right")] >= at + len(content):
                    spans.append((at, at + len(content), k))
                at = raw.find(content, at + len(content))
        borders = np.unique(np.concatenate([offsets, np.array([x for a, b, _ in spans for x in (a, b)], dtype=np.int64)]))
        start = self._word_starts(data, borders)
        for a, b, _ in spans:
            start = start[(start <= a) | (start >= b)]
        size = np.diff(np.append(start, len(data)))
        sums = _sums(data)
        hashes, first, word = np.unique(_spans(sums, start, start + size), return_index=True, return_inverse=True)
        special = {int(word[np.searchsorted(start, a)]): k for a, _, k in spans}
        apart = size[first] > TRIE_DEPTH
        apart[list(special)] = True
        short, apart = np.flatnonzero(~apart), np.flatnonzero(apart)
        by_size = short[np.argsort(-size[first[short]], kind="stable")]
        self._learn(hashes[by_size], data, sums, start[first[by_size]], size[first[by_size]])
        at = np.searchsorted(self.known, hashes[short])
        base, count = np.zeros(len(first), dtype=np.int64), np.zeros(len(first), dtype=np.int64)
        base[short], count[short] = self.known_at[at], self.known_count[at]
        long = np.array([w for w in apart.tolist() if w not in special], dtype=np.int64)
        long_ids, count[long] = self._encode_long(data, start[first[long]], size[first[long]])
        base[long] = len(self.known_ids) + np.cumsum(count[long]) - count[long]
        count[list(special)] = 1
        base[list(special)] = len(self.known_ids) + len(long_ids) + np.arange(len(special))
        ids = np.concatenate([self.known_ids, long_ids.astype(np.int32), np.array(list(special.values()), dtype=np.int32)]) if len(apart) else self.known_ids
        per_word = count[word]
        ends = np.concatenate([[0], np.cumsum(per_word)])
        flat = ids[np.repeat(base[word] - ends[:-1], per_word) + np.arange(ends[-1])]
        return flat, ends[np.searchsorted(start, offsets)]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text of a string column. A null text counts as empty."""
        return [ids for _, part in self.encode_parts(texts) for ids in part]

    def encode_parts(self, texts: pa.Array):
        """As `encode`, block by block: (first row, ids of each text)."""
        for first, data, offsets in text_chunks(texts, BLOCK_BYTES):
            ids, at = self.encode_block(data, offsets)
            yield first, np.split(ids, at[1:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids. Bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * 0x9E3779B1 >> 16) & 0xFFFFF


def _sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(BASE, len(data)), out=sums[1:])
    return sums


def _spans(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes between start and end, whatever their place."""
    return (sums[end] - sums[start]) * _power_table(BASE_INVERSE, len(sums))[start]
