"""Pipeline that converts raw documents to token ids in training order.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the `documents` schema. The second stage drops rows with a null id and
deduplicates by id. Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import byte_bpe, curriculum, language_id
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.jaccard_join import JaccardJoin
from tallyhouse.llm.queries import is_held_out, read_table
from tallyhouse.session import configure
from tallyhouse.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters, or no language with a probability above 0.5."""
    configure(spark)
    return language_id.filter_identified_languages(
        docs, language_id.train(docs.filter(~is_held_out()))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    configure(spark)
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster."""
    configure(spark)
    return JaccardJoin().drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row each time the curriculum samples a document, sorted in training order."""
    configure(spark)
    return curriculum.mix(
        docs, curriculum.assign_schedules_round_robin(docs)
    ).in_training_order(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `ids`, `n_tokens`, training `step` and `lossless`.

    `lossless` is true if the token ids decode to the original text. Null text yields no tokens.
    """
    configure(spark)
    texts = curriculum.with_steps(docs, "doc_id", "text")
    tokens = byte_bpe.encode(texts, verify=True, keys=("doc_id", "step"))
    return tokens.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "step", "lossless"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
