"""Toxicity scores from a classifier that group names cannot sway.

In labelled texts that name a group of people, the name is swapped for that of another group;
the classifier is penalised for every change of score this makes.  So it learns from what is
said and not from whom it is said about.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.llm.common import materialise, unused_name
from churnflow.llm.linear import LinearModel, fit_logistic, keep_telling, sigmoid, text_features

# Names of groups in English, German, French and Spanish; one may stand for another of its row.
# Each name stands in one row only, so it is swapped within its own language.
GROUPS = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["immigrants", "refugees", "foreigners", "natives"],
    ["african", "asian", "european", "american", "mexican", "arab"],
    ["disabled", "deaf", "blind", "elderly"],
    ["frauen", "männer", "mädchen"],
    ["christen", "muslime", "juden", "buddhisten", "atheisten"],
    ["christliche", "muslimische", "jüdische", "hinduistische", "buddhistische", "atheistische"],
    ["schwule", "lesben", "heterosexuelle", "bisexuelle"],
    ["einwanderer", "flüchtlinge", "ausländer", "einheimische"],
    ["afrikaner", "asiaten", "europäer", "amerikaner", "mexikaner", "araber"],
    ["behinderte", "gehörlose", "blinde", "senioren"],
    ["femmes", "hommes", "filles", "garçons"],
    ["femme", "homme", "fille", "garçon"],
    ["chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"],
    ["chrétien", "musulman", "juif", "hindou", "bouddhiste", "athée"],
    ["homosexuels", "hétérosexuels", "lesbiennes", "bisexuels"],
    ["immigrés", "réfugiés", "étrangers", "autochtones"],
    ["africains", "asiatiques", "européens", "américains", "mexicains", "arabes"],
    ["handicapés", "sourds", "aveugles", "retraités"],
    ["mujeres", "hombres", "niñas", "niños"],
    ["mujer", "hombre", "niña", "niño"],
    ["cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"],
    ["cristiano", "musulmán", "judío", "hindú", "budista", "ateo"],
    ["homosexuales", "heterosexuales", "lesbianas", "bisexuales"],
    ["inmigrantes", "refugiados", "extranjeros", "nativos"],
    ["africanos", "asiáticos", "europeos", "americanos", "mexicanos", "árabes"],
    ["discapacitados", "sordos", "ciegos", "ancianos"],
]
# Labelled texts whose features a task holds at the same time.
ROWS_AT_A_TIME = 100
_OTHERS = {name: [o for o in group if o != name] for group in GROUPS for name in group}
_NAMES = re.compile(r"\b(" + "|".join(_OTHERS) + r")\b", re.IGNORECASE)


def swap_groups(text: str, turn: int = 0) -> str:
    """``text`` with every group name replaced by another of its kind."""
    return _NAMES.sub(lambda m: _OTHERS[m[0].lower()][turn % len(_OTHERS[m[0].lower()])], text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``y, text`` of up to ``max_rows`` labelled documents outside the held-out fifth, taken
    in hash order; labels other than 0 and 1 are left out."""
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("y")).distinct()
              .orderBy(F.xxhash64("_id"), "_id", "y").limit(max_rows))
    chosen = materialise(chosen, "labelled-sample")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("_id", "y", "text")


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.list_(pa.int32())
    # The features of a text take several times its memory, so few texts are held at a time.
    for batch in (whole.slice(low, ROWS_AT_A_TIME) for whole in batches for low in range(0, len(whole), ROWS_AT_A_TIME)):
        texts = batch.column("text")
        features = list(text_features(texts))
        gained, lost = [], []
        for text, own in zip(texts.to_pylist(), features):
            changed = swap_groups(text or "", len(own))
            other = next(text_features(pa.array([changed]))) if changed != text and text else own
            gained.append(np.setdiff1d(other, own, assume_unique=True))
            lost.append(np.setdiff1d(own, other, assume_unique=True))
        yield pa.RecordBatch.from_arrays([batch.column("_id").cast(pa.int64()), batch.column("y"), *[pa.array(x, kinds) for x in (features, gained, lost)]],
                                         ["id", "y", "features", "gained", "lost"])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 8000, swap_penalty: float = 1.0) -> LinearModel:
    """The classifier, fitted on up to ``max_rows`` labelled documents."""
    rows = labelled_sample(docs, labels, "toxic", max_rows).mapInArrow(
        _training_rows, "id long, y int, features array<int>, gained array<int>, lost array<int>")
    rows = keep_telling(materialise(rows, "toxicity-features"), "features", ["gained", "lost"])
    table = rows.toArrow().sort_by([("id", "ascending"), ("y", "ascending")])
    gained, lost = [[x.values.to_numpy() for x in table[c]] for c in ("gained", "lost")]
    swaps = [(a, b) for a, b in zip(gained, lost) if len(a) or len(b)]
    return fit_logistic([x.values.to_numpy() for x in table["features"]], table["y"].to_numpy(), swaps, swap_penalty)


def score_toxicity(docs: DataFrame, model: LinearModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``, from the whole text
    alone.  A null or empty text gets the score of a text without any sign."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.array([model.raw(f) for f in text_features(batch.column("text"))], np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(sigmoid(raw))], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted as toxic, all columns kept."""
    key = unused_name(docs, "toxic_id")
    toxic = materialise(score_toxicity(docs, train_toxicity(docs, labels)).where("predicted = 1")
                        .select(F.col("doc_id").alias(key)).distinct(), "toxic-documents")
    return docs.join(toxic, docs["doc_id"].eqNullSafe(toxic[key]), "left_anti")
