"""What customers and tickets go through over time: contact episodes and ticket lifecycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions.exprs import epoch_micros

DAY_MICROS = 86_400_000_000


def contact_episodes(tickets: DataFrame, gap_days: int = 7) -> DataFrame:
    """Each customer's contacts, grouped into episodes that end when `gap_days` pass without another one.

    Time is cut into blocks as long as the gap. Contacts of one block always belong together, so
    only the first and last time of each customer's blocks are put in order, however many tickets a
    customer has. Rows without a creation time are left out; those without a customer form one customer.
    """
    gap = gap_days * DAY_MICROS
    contacts = tickets.where(F.col("created_at").isNotNull()).select(
        F.struct("customer_id").alias("who"), F.floor(epoch_micros("created_at") / gap).alias("block"),
        "created_at", "ticket_id", "agent_id", "escalated")
    blocks = contacts.groupBy("who", "block").agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    order = Window.partitionBy("who").orderBy("block")
    pause = epoch_micros("first") - epoch_micros(F.lag("last").over(order))
    opened = blocks.withColumn("opened", F.when(F.coalesce(pause > gap, F.lit(True)), F.col("first")))
    starts = opened.select("who", "block", F.max("opened").over(order).alias("episode_start"))
    return (contacts.join(starts, ["who", "block"]).groupBy("who", "episode_start")
            .agg(F.max("created_at").alias("episode_end"), F.count_distinct("ticket_id").alias("tickets"),
                 F.count_distinct("agent_id").alias("agents"), F.coalesce(F.bool_or("escalated"), F.lit(False)).alias("escalated"))
            .select("who.customer_id", "episode_start", "episode_end", "tickets", "agents", "escalated"))


def ticket_lifecycle(events: DataFrame) -> DataFrame:
    """Times to first reply and resolution, time pending, handoffs and reopenings of every created ticket.

    Events may arrive in any order and more than once. Those before a ticket's creation are left
    out, and so are tickets without a creation event. A pending stretch lasts until the next event
    with a status; one without such an end does not count.
    """
    ticket = Window.partitionBy("ticket_id")
    earlier = ticket.orderBy("event_ts", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    kind, at, status = F.col("event_type"), F.col("event_ts"), F.lower("status")
    own = (events.select("event_id", "ticket_id", "event_type", "event_ts", "status", "agent_id").dropDuplicates(["event_id"])
           .withColumn("created_at", F.min(F.when(kind == "created", at)).over(ticket)).where(at >= F.col("created_at")))
    agent = F.when(kind == "assigned", F.col("agent_id"))
    placed = own.select(
        "*", F.last(F.when(status.isNotNull(), F.struct(status.alias("status"), at.alias("at"))), ignorenulls=True).over(earlier).alias("before"),
        F.last(agent, ignorenulls=True).over(earlier).alias("former_agent"))
    since = lambda start, end: (epoch_micros(end) - epoch_micros(start)) / 6e7
    pending = F.when(status.isNotNull() & (F.col("before.status") == "pending"), since(F.col("before.at"), at))
    solved = (kind == "status_changed") & status.isin("solved", "closed")
    return placed.groupBy("ticket_id", "created_at").agg(
        since(F.col("created_at"), F.min(F.when(kind == "replied", at))).alias("first_reply_minutes"),
        since(F.col("created_at"), F.min(F.when(solved, at))).alias("resolution_minutes"),
        F.coalesce(F.sum(pending), F.lit(0.0)).alias("pending_minutes"),
        F.count_if(agent != F.col("former_agent")).alias("handoffs"), F.count_if(kind == "reopened").alias("reopens"))


# --- reference SQL (DuckDB), used as a test ----------------------------------

CONTACT_EPISODES_SQL = """
WITH c AS (SELECT *, created_at - lag(created_at) OVER w > INTERVAL 7 DAY AS apart FROM helpdesk_tickets
  WHERE created_at IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY created_at)),
e AS (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY customer_id ORDER BY created_at) AS episode FROM c)
SELECT customer_id, min(created_at) AS episode_start, max(created_at) AS episode_end, count(DISTINCT ticket_id) AS tickets,
  count(DISTINCT agent_id) AS agents, coalesce(bool_or(escalated), false) AS escalated
FROM e GROUP BY customer_id, episode
"""

TICKET_LIFECYCLE_SQL = """
WITH once AS (SELECT DISTINCT ON (event_id) * FROM ticket_events),
born AS (SELECT ticket_id, min(event_ts) AS created_at FROM once WHERE event_type = 'created' GROUP BY ticket_id),
e AS (SELECT once.*, created_at, lower(once.status) AS s FROM once JOIN born USING (ticket_id) WHERE event_ts >= created_at),
stretches AS (SELECT ticket_id, s, date_diff('microsecond', event_ts,
    lead(event_ts) OVER (PARTITION BY ticket_id ORDER BY event_ts, event_id)) / 6e7 AS minutes FROM e WHERE s IS NOT NULL),
pending AS (SELECT ticket_id, sum(minutes) AS minutes FROM stretches WHERE s = 'pending' GROUP BY ticket_id),
moves AS (SELECT ticket_id, agent_id <> lag(agent_id) OVER (PARTITION BY ticket_id ORDER BY event_ts, event_id) AS moved
  FROM e WHERE event_type = 'assigned' AND agent_id IS NOT NULL),
handed AS (SELECT ticket_id, count(*) FILTER (moved) AS n FROM moves GROUP BY ticket_id)
SELECT ticket_id, created_at,
  date_diff('microsecond', created_at, min(event_ts) FILTER (event_type = 'replied')) / 6e7 AS first_reply_minutes,
  date_diff('microsecond', created_at, min(event_ts) FILTER (event_type = 'status_changed' AND s IN ('solved', 'closed'))) / 6e7 AS resolution_minutes,
  coalesce(any_value(pending.minutes), 0) AS pending_minutes, coalesce(any_value(handed.n), 0) AS handoffs,
  count(*) FILTER (event_type = 'reopened') AS reopens
FROM e LEFT JOIN pending USING (ticket_id) LEFT JOIN handed USING (ticket_id) GROUP BY ticket_id, created_at
"""
