"""Quality scores by co-training.

One classifier sees a page's words, the other what is known about the page: source, language,
length and layout.  In each round each of them scores all documents and labels those it is surest
of for the other to learn from; at last their calibrated log odds are added.

The words are hashed once, and only features that tell good from poor pages are kept.  Spark
scores the documents and counts the features of the sure ones, so what reaches the
driver is bounded by the number of features, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.common import materialise
from churnflow.llm.linear import (
    DIMENSIONS, LinearModel, calibrated, fit_logistic, sigmoid, telling_features, text_features)
from churnflow.llm.toxicity import held_out, labelled_sample

VIEWS = ("words", "facts")
# Log odds are compared in steps of a hundredth; labels less sure than this many are not passed on.
SURE_STEPS = 150

# A view's model with the slope and shift that turn its scores into log odds.
View = tuple[LinearModel, float, float]


def page_metadata(docs: DataFrame) -> DataFrame:
    """``docs`` with ``facts``: source and language, and length, lines and marks in steps, as
    hashed features."""
    text = F.coalesce(F.col("text"), F.lit(""))
    step = lambda x: F.round(F.log2(x + 1) * 2)
    marks = F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]"))
    facts = [F.col("source"), F.col("lang"), step(F.length(text)), step(F.length(text) / F.size(F.split(text, "\n"))),
             F.round(F.least(F.lit(20), 20 * marks / (F.length(text) + 1)))]
    return docs.withColumn("facts", F.array(*[
        F.pmod(F.xxhash64(F.lit(i), f.cast("string")), F.lit(DIMENSIONS)).cast("int") for i, f in enumerate(facts)]))


def _word_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("y"), pa.array(list(text_features(batch.column("text"))), pa.list_(pa.int32()))],
                                         ["y", "words"])


def both_views(docs: DataFrame, used: np.ndarray) -> DataFrame:
    """``doc_id, words, facts`` for every row of ``docs``, with the ``used`` words only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array([f[used[f]] for f in text_features(batch.column("text"))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), words, batch.column("facts")], ["doc_id", "words", "facts"])

    return page_metadata(docs.select("doc_id", "text", "source", "lang")).select("doc_id", "text", "facts").mapInArrow(
        run, "doc_id long, words array<int>, facts array<int>")


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return column.flatten().to_numpy(zero_copy_only=False), pc.list_value_length(column).to_numpy(zero_copy_only=False)


def _log_odds(views: list[View], batch: pa.RecordBatch) -> list[np.ndarray]:
    """Each row's log odds of being good, by each view."""
    return [model.raw_all(*_lists(batch.column(c))) * slope + shift for (model, slope, shift), c in zip(views, VIEWS)]


def _steps(views: list[View], batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.rint(np.clip(odds, -30, 30) * 100).astype(np.int64) for odds in _log_odds(views, batch)]


def sure_limits(pool: DataFrame, views: list[View], share: float, good: float) -> list[tuple[int, int]]:
    """For each view the steps up to which a document counts as surely poor and from which as
    surely good: ``share`` of the pool in all, ``good`` of it good ones.  Equally sure documents
    are all taken."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, steps in enumerate(_steps(views, batch)):
                values, counts = np.unique(steps, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), k, np.int32)), pa.array(values), pa.array(counts)], ["view", "step", "n"])

    table = (pool.select(*VIEWS).mapInArrow(run, "view int, step long, n long").groupBy("view", "step").agg(F.sum("n").alias("n"))
             .toPandas().sort_values("step"))
    limits = []
    for k in range(len(VIEWS)):
        steps, n = [table.loc[table["view"] == k, c].to_numpy() for c in ("step", "n")]
        if not len(steps):
            limits.append((-SURE_STEPS, SURE_STEPS))
            continue
        wanted = share * n.sum()
        low = steps[np.searchsorted(np.cumsum(n), wanted * (1 - good))]
        high = steps[::-1][np.searchsorted(np.cumsum(n[::-1]), wanted * good)]
        limits.append((min(int(low), -SURE_STEPS), max(int(high), SURE_STEPS)))
    return limits


def exchanged_counts(pool: DataFrame, views: list[View], limits: list[tuple[int, int]]) -> np.ndarray:
    """In how many documents each feature stands, by the view that learns, and the label that the
    other view is sure of; the place after the last feature counts the documents."""
    shape = (len(VIEWS), 2, DIMENSIONS + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(shape, np.int64)
        for batch in batches:
            for k, steps in enumerate(_steps(views, batch)):
                values, lengths = _lists(batch.column(VIEWS[1 - k]))
                for label, rows in enumerate((steps <= limits[k][0], steps >= limits[k][1])):
                    found[1 - k, label] += np.bincount(values[np.repeat(rows, lengths)], minlength=DIMENSIONS + 1)
                    found[1 - k, label, -1] += rows.sum()
        places = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(found.flat[places])], ["place", "n"])

    table = pool.select(*VIEWS).mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(shape, np.int64)
    counts.flat[table["place"].to_numpy(np.int64)] = table["n"].to_numpy(np.int64)
    return counts


def learned_from_counts(counts: np.ndarray, rows: list[np.ndarray], labels: np.ndarray) -> LinearModel | None:
    """A naive Bayes model of the exchanged labels, scaled to fit the labelled ``rows``; None if it
    has documents of one label only or contradicts the rows."""
    (poor, good), (n_poor, n_good) = counts[:, :-1], counts[:, -1]
    if not n_poor or not n_good:
        return None
    weights = np.where(poor + good >= 4, np.log((good + 1) / (n_good + 2)) - np.log((poor + 1) / (n_poor + 2)), 0.0)
    slope, shift = calibrated(np.array([weights[r].sum() for r in rows]), labels)
    return LinearModel((weights * slope).astype(np.float32), shift) if slope > 0 else None


def co_train(table: DataFrame, sample: DataFrame, rounds: int = 3, share: float = 0.1) -> list[View]:
    """The text view and the metadata view, trained on the labelled ``sample`` (``_id, y``) and on all
    documents of ``table`` outside the held-out fifth.

    In each round each view passes on the ``share`` of those documents it is surest of, in the
    proportions of the labelled classes.  Documents with a label are scored like the others, so
    features need no join with the labels and those beyond the sample take part too.  A quarter of the labelled rows is used for
    calibration alone.
    """
    known = (table.join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("doc_id", "y", *VIEWS)
             .toArrow().sort_by([("doc_id", "ascending"), ("y", "ascending")]))
    y = known["y"].to_numpy()
    columns = [[x.values.to_numpy() for x in known[c]] for c in VIEWS]
    tests = np.arange(len(y)) % 4 == 0
    pool = table.where(~held_out(F.col("doc_id")))
    taught: list[LinearModel | None] = [None, None]
    for turn in range(rounds + 1):
        views = []
        for rows, start in zip(columns, taught):
            model = fit_logistic([r for r, t in zip(rows, tests) if not t], y[~tests], start=start)
            views.append((model, *calibrated(np.array([model.raw(r) for r, t in zip(rows, tests) if t]), y[tests])))
        if turn == rounds or len(set(y[~tests])) < 2:
            return views
        counts = exchanged_counts(pool, views, sure_limits(pool, views, share, y[~tests].mean()))
        taught = [learned_from_counts(own, [r for r, t in zip(rows, tests) if not t], y[~tests]) for own, rows in zip(counts, columns)]


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, max_words: int = 4096, **settings) -> DataFrame:
    """``doc_id, held_out, score, kept`` for every row of ``docs``: the chance that a document
    is good, and whether it is at least a half.

    Up to ``max_rows`` labelled documents are learned from, taken in hash order, and none of the
    fifth held out by the checksum of the id.  The text view weighs the ``max_words`` features
    that differ most between good and poor ones.  Null texts and metadata count as empty.  Repeated
    rows get equal scores; an empty table gives no rows.
    """
    sample = labelled_sample(docs, labels, "quality", max_rows)
    # Exchanged labels may raise a feature's weight, so the bar is lower than in a single fit.
    used = telling_features(materialise(sample.select("y", "text").mapInArrow(_word_features, "y int, words array<int>"), "quality-words"), "words", 3.0, max_words)
    table = materialise(both_views(docs, np.zeros(DIMENSIONS, bool) if used is None else used), "quality-views")
    views = co_train(table, sample.select("_id", "y").distinct(), **settings)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sigmoid(sum(_log_odds(views, batch))))], ["doc_id", "score"])

    scored = table.select("doc_id", *VIEWS).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).alias("kept"))
