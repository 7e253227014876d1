"""Train, save, reload and score the four ticket predictors."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from servicelens.operators import models as M
from servicelens.session import output_dir
from servicelens.sources.sinks import path_exists, read_back, write_table
from servicelens.sources.tables import read_table


def _model_dir(spark, base_dir, out_dir=None):
    return out_dir or output_dir(spark, "train_ticket_models", base_dir)


def train_ticket_models(spark, base_dir, out_dir=None, trees=100):
    """Fit the four forests on the 80 % split, save them, reload one to prove the
    saved form scores without refitting, and write the holdout score table."""
    out = _model_dir(spark, base_dir, out_dir)
    tickets = read_table(spark, base_dir, "helpdesk_tickets")
    models, test = M.fit_models(tickets, trees=trees)
    for name, model in models.items():
        model.write().overwrite().save(f"{out}/models/{name}")
    reloaded = {name: PipelineModel.load(f"{out}/models/{name}") for name in models}
    write_table(M.evaluate(reloaded, test), f"{out}/scores")
    return read_back(spark, f"{out}/scores")


def _saved_models(spark, base_dir, out_dir):
    """The saved models. They are trained first only when none have been saved yet."""
    out = _model_dir(spark, base_dir, out_dir)
    if not all(path_exists(spark, f"{out}/models/{n}/metadata") for n in M.MODEL_SPECS):
        train_ticket_models(spark, base_dir, out_dir)
    return {n: PipelineModel.load(f"{out}/models/{n}") for n in M.MODEL_SPECS}


def model_class_report(spark, base_dir, out_dir=None):
    """How well the saved classifiers tell each label on the test tickets."""
    models = _saved_models(spark, base_dir, out_dir)
    return M.class_report(models, M.labelled_split(read_table(spark, base_dir, "helpdesk_tickets"))[1])


def score_tickets(spark, base_dir, out_dir=None):
    """Score every helpdesk ticket with the saved models and write the scored table.
    Models are trained first only when none have been saved yet."""
    out = _model_dir(spark, base_dir, out_dir)
    models = _saved_models(spark, base_dir, out_dir)
    scored = M.score(models, read_table(spark, base_dir, "helpdesk_tickets"))
    write_table(scored, f"{out}/scored_tickets")
    return read_back(spark, f"{out}/scored_tickets")
