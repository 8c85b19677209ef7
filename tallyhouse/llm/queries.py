"""Ready-to-run reports built on the corpus operators. Each takes `(spark, data_dir)`.

`data_dir` contains `documents.parquet` (doc_id, text, lang, source) and `embeddings.parquet`
(vec_id, embedding). Where an operator returns texts, spans or token ids, the report returns their
SHA-256 digests, which is enough to compare two runs. A `..._SQL` constant next to a report is an
independent DuckDB implementation that the tests compare it against.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    expr,
    lit,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    when,
)

from tallyhouse.llm import byte_bpe, curriculum, language_id, vector_search
from tallyhouse.llm.corpus import WORD_PATTERN, deduplicate_by_id
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.jaccard_join import JaccardJoin
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.pii import PiiFinder
from tallyhouse.llm.pii_rules import RULES
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.session import configure


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return configure(spark).read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Flag a deterministic 20% of documents as the held-out test set."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and runs of lines from each document."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability. Training excludes the held-out set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language_id.predict(
        docs, language_id.train(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with whole-run source weights of 1, 2, 3, 1, ..."""
    docs = read_table(spark, data_dir, "documents")
    return curriculum.mix(
        docs, curriculum.assign_schedules_round_robin(docs)
    ).per_document()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth vector by fixed-point inner product."""
    vectors = vector_search.to_fixed_point(
        read_table(spark, data_dir, "embeddings"), scale=256
    )
    return vector_search.top_k(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5, exclude_self=True
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document, the id of the retained copy and a digest of the case-folded text."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_exact_duplicates(
        docs, label=lambda text: hashlib.sha256(text).hexdigest()
    )
    return groups.withColumnRenamed("label", "text_sha256")


EXACT_DUPLICATE_GROUPS_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of rule matches, and all `spans` as text."""
    docs = deduplicate_by_id(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    kinds = [rule.kind for rule in RULES]
    is_rule_based = ~col("learned")
    label = concat_ws(":", "kind", "start", "end").alias("label")
    span = struct(array_position(lit(kinds), col("kind")), "start", label)

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(collect_list(spans))["label"], ",")

    doc_spans = docs.select("doc_id").join(PiiFinder().spans(docs), "doc_id", "left")
    return doc_spans.groupBy("doc_id").agg(
        *(
            count_if(is_rule_based & (col("kind") == kind)).alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(when(is_rule_based, span)), 256).alias("base_sha256"),
        format_spans(when(col("kind").isNotNull(), span)).alias("spans"),
        count_if("learned").alias("n_learned"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids, decoded text and offsets."""
    return byte_bpe.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        expr("length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("bytes", 256).alias("decoded_sha256"),
        sha2("packed_offsets", 256).alias("offsets_sha256"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 50-word passages; return word counts and a digest of each remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    text = concat_ws(" ", regexp_extract_all("text", lit(WORD_PATTERN), 0))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(text, 256).alias("kept_sha256")
    )
