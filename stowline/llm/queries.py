"""Reports that run the corpus operators on a table directory. Each takes (spark, data_dir)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    sha2,
    size,
    substring,
    transform,
)

from stowline.llm import nearest, packing, secret_scan
from stowline.llm.exact_dedup import find_exact_duplicates
from stowline.llm.html_extraction import extract_main_text
from stowline.llm.jaccard_join import find_near_duplicates
from stowline.llm.language_id import fit_dictionaries, identify_languages
from stowline.llm.mixing import plan_mix
from stowline.llm.personal_data import find_personal_data, fit_tagger
from stowline.llm.personal_examples import generate_weak_examples
from stowline.llm.personal_patterns import PATTERN_KINDS
from stowline.llm.token_counts import length_histogram
from stowline.sources.files import escape_glob
from stowline.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(table_path(data_dir, table_name)))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, excluding itself, of each embedding with an id divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest.search(
        nearest.build_index(embeddings), embeddings.where("vec_id % 100 = 0")
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the document count, quantile and tokens left after truncation for each token length."""
    return length_histogram(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of personal data (PII) in each document."""
    docs = read_table(spark, data_dir, "documents")
    return _build_span_report(
        find_personal_data(docs, fit_tagger(generate_weak_examples(docs))),
        PATTERN_KINDS,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets in each document."""
    spans_df = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(spans_df, list(secret_scan.PATTERNS))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in the packed sequences."""
    return build_chunk_report(
        packing.pack(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using dictionaries fitted without the 25% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_dictionaries(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document (``taken``), with source weights cycling through 5, 2, 1."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each row in ``pages`` as a single line."""
    blocks_df = extract_main_text(read_table(spark, data_dir, "pages"))
    text_df = blocks_df.select(
        "page_id", "url", array_join("blocks", " ").alias("text")
    )
    return text_df.withColumn("n_chars", length("text").cast("long"))


REPORTS = (
    page_texts,
    predicted_languages,
    exact_copies,
    near_copies,
    personal_data_spans,
    secret_spans,
    token_lengths,
    source_mix,
    packed_pieces,
    nearest_vectors,
)


def build_chunk_report(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per chunk, with its token ``ids`` and their checksum."""
    byte_offset, byte_length = (
        col(name).cast("int") * packing.ID_BYTES for name in ("offset", "length")
    )
    chunks = sequences.select("*", inline("pieces"))
    return chunks.withColumn(
        "ids", substring("ids", byte_offset + 1, byte_length)
    ).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "window", "step_id", "rank", "ids"),
    )


def _build_span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return each row's pattern span counts by kind, their digest, and all spans as a string."""

    def filter_by_kind(kind: str) -> Column:
        return F.filter("pattern_spans", lambda span: span.kind == kind)

    def serialize_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return spans_df.select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans("pattern_spans"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )
