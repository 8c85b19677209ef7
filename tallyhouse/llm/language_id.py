"""Language identification using sparse multinomial logistic regression on character n-grams.

Document frequencies are computed over all labelled texts. Weights are fitted on a bounded sample:
in each epoch, one task per shard runs FTRL from the shared state, and the updates are averaged.
One fifth of the sample is held out for temperature calibration.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    xxhash64,
)

from tallyhouse.llm.batches import (
    Columns,
    flatten_lists,
    map_batches,
    map_partitions,
    split_batch,
)
from tallyhouse.llm.char_ngrams import NUM_FEATURES, count_ngrams, tf_idf
from tallyhouse.llm.softmax import Ftrl, fit_temperature, softmax
from tallyhouse.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Limits the size of the broadcast model, which has up to `NUM_FEATURES` weights per language.
MAX_LANGUAGES = 256
MAX_TRAINING_ROWS = 20_000

_NUM_SHARDS = 8
_CALIBRATION_SHARE = 5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. `weights` has a row per language and a column per active feature.

    `columns` maps each feature to its column; inactive features share a column of zeros.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return calibrated logits with one row per text and one column per language."""
        vectors = tf_idf(texts, self.idf)
        columns = self.columns[vectors.features]
        raw_logits = [
            vectors.row_sums(vectors.values * weights[columns])
            for weights in self.weights
        ]
        return np.column_stack(raw_logits) / self.temperature


def train(
    labelled: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    epochs: int = 3,
    optimizer: Ftrl = Ftrl(),
) -> LanguageModel:
    """Fit a model on (text, lang) rows, ignoring rows with a null language or no letters.

    Weights are fitted on at most `max_rows` distinct, untruncated texts, sampled by text hash with
    an equal quota per language. If there are no usable rows, the model has no languages.
    """
    labelled = labelled.select("text", "lang").filter(
        col("lang").isNotNull() & _has_letter()
    )
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model can tell at most {MAX_LANGUAGES} languages apart")
    if not lang_counts:
        return LanguageModel((), np.empty(0), np.empty(0, int), np.empty((0, 0)))
    languages = tuple(sorted(lang_counts))
    idf = 1 + np.log(
        (1 + sum(lang_counts.values())) / (1 + _count_document_frequencies(labelled))
    )
    with scratch_scope():
        sample = _sample_per_language(
            labelled, languages, max(1, max_rows // len(languages))
        )
        is_holdout = col("rank") % _CALIBRATION_SHARE == 0
        weights = _fit_weights(
            sample.filter(~is_holdout), idf, len(languages), epochs, optimizer
        )
        active = weights.any(axis=1)
        columns = np.where(active, np.cumsum(active), 0)
        weights = np.vstack([np.zeros_like(weights[:1]), weights[active]]).T.copy()
        model = LanguageModel(languages, idf, columns, weights)
        return replace(
            model, temperature=_calibrate_temperature(sample.filter(is_holdout), model)
        )


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, the most likely language `lang_pred` and its `score` per (doc_id, text) row.

    Predictions use the full text and no other input. Ties are broken by ascending language name.
    If the text is null or has no letters, or the model has no languages, the result is `und` with
    score 0. Every row is scored, including duplicates and null ids. Other columns are ignored.
    """
    return docs.select("doc_id", _prediction_column(docs, model).alias("best")).select(
        "doc_id", "best.*"
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores above `min_score`, preserving all columns."""
    return docs.filter(_prediction_column(docs, model)["score"] > min_score)


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _broadcast_model(
    rows: DataFrame, model: LanguageModel
) -> Callable[[], LanguageModel]:
    """Broadcast the model and return a getter for use in tasks.

    Only the fields are broadcast, so deserializing them does not require this library.
    """
    fields = rows.sparkSession.sparkContext.broadcast(vars(model))
    return lambda: LanguageModel(**fields.value)


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    get_model = _broadcast_model(docs, model)

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        labels = pa.array([UNDETERMINED, *get_model().languages])
        probs = np.zeros((len(texts), len(labels)))
        if get_model().languages and len(texts):
            logits = np.vstack(
                [get_model().logits(chunk) for chunk in split_batch(texts)]
            )
            probs[:, 1:] = (
                softmax(logits) * has_letter.to_numpy(zero_copy_only=False)[:, None]
            )
        predictions = labels.take(probs.argmax(axis=1)), probs.max(axis=1)
        return pa.StructArray.from_arrays(predictions, ["lang_pred", "score"])

    return predict_language("text", _has_letter())


def _count_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Count the number of texts that contain each feature."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_counts = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            doc_counts += np.bincount(
                count_ngrams(batch["text"]).features, minlength=NUM_FEATURES
            )
        yield np.flatnonzero(doc_counts), doc_counts[doc_counts > 0]

    counts = map_partitions(
        texts.select("text"), count_partition, "feature int, texts long"
    )
    totals = counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    frequencies = np.zeros(NUM_FEATURES)
    frequencies[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return frequencies


def _sample_per_language(
    labelled: DataFrame, languages: tuple[str, ...], rows_per_language: int
) -> DataFrame:
    """Sample each language's distinct texts with the smallest hashes, as (label, rank, text).

    The broadcast tables have only one row per language or one per sampled text.
    """
    hashed = labelled.withColumn("hash", xxhash64("text"))
    rank = row_number().over(Window.partitionBy("lang").orderBy("hash"))
    hashes = materialize(hashed.select("lang", "hash").distinct(), "text_hashes")
    # Hashes are uniform, so a language's row count predicts a narrow range for its smallest hashes.
    lang_counts = hashes.groupBy("lang").count()
    fraction = (2 * rows_per_language + 50) / col("count")
    candidates = hashes.join(broadcast(lang_counts), "lang").filter(
        col("hash") / 2.0**64 + 0.5 <= fraction
    )
    sampled_hashes = candidates.select("lang", "hash", rank.alias("rank")).filter(
        col("rank") <= rows_per_language
    )
    label = array_position(lit(list(languages)), col("lang")) - 1
    texts = hashed.join(broadcast(sampled_hashes), ["lang", "hash"])
    sample = texts.groupBy(label.alias("label"), "rank").agg(
        F.min("text").alias("text")
    )
    return materialize(sample, "training_sample")


def _fit_weights(
    sample: DataFrame, idf: np.ndarray, classes: int, epochs: int, optimizer: Ftrl
) -> np.ndarray:
    """Fit a feature-by-class weight matrix using iterative parameter mixing."""
    sc = sample.sparkSession.sparkContext
    shards = sample.withColumn("shard", col("rank") % _NUM_SHARDS).groupBy("shard")
    state = np.zeros((2, NUM_FEATURES * classes), np.float32)
    for _ in range(epochs):
        active_indices = np.flatnonzero(state[1])
        broadcast_state = sc.broadcast((idf, active_indices, state[:, active_indices]))
        train_fn = partial(
            _train_shard, common=broadcast_state, classes=classes, optimizer=optimizer
        )
        deltas = shards.applyInArrow(
            lambda rows: train_fn(rows), "cell long, z double, n double"
        )
        totals = (
            deltas.groupBy("cell")
            .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
            .toArrow()
        )
        mean_delta = (
            np.stack([totals["z"].to_numpy(), totals["n"].to_numpy()]) / _NUM_SHARDS
        )
        state[:, totals["cell"].to_numpy()] += mean_delta
        broadcast_state.destroy()
    return optimizer.weights(*state).reshape(NUM_FEATURES, classes)


def _train_shard(
    rows: pa.Table, common: Broadcast, classes: int, optimizer: Ftrl
) -> pa.Table:
    """Train one pass over a shard, interleaving languages, and return the shared state's deltas."""
    idf, active_indices, initial_state = common.value
    state = np.zeros((2, NUM_FEATURES * classes), np.float32)
    state[:, active_indices] = initial_state
    z, n = state.reshape(2, NUM_FEATURES, classes)
    for batch in rows.sort_by(
        [("rank", "ascending"), ("label", "ascending")]
    ).to_batches():
        for chunk in split_batch(batch):
            optimizer.learn(z, n, tf_idf(chunk["text"], idf), chunk["label"].to_numpy())
    state[:, active_indices] -= initial_state
    changed_indices = np.flatnonzero(state.any(axis=0))
    deltas = state[:, changed_indices].astype(np.float64)
    return pa.table({"cell": changed_indices, "z": deltas[0], "n": deltas[1]})


def _calibrate_temperature(sample: DataFrame, model: LanguageModel) -> float:
    get_model = _broadcast_model(sample, model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return batch["label"], batch["rank"], get_model().logits(batch["text"]).tolist()

    scored = map_batches(
        sample, score_batch, "label long, rank int, logits array<double>"
    ).toArrow()
    scored = scored.sort_by([("rank", "ascending"), ("label", "ascending")])
    logits = flatten_lists(scored["logits"])[0].reshape(-1, len(model.languages))
    return fit_temperature(logits, scored["label"].to_numpy())
