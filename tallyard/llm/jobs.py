"""Jobs that run the corpus operators on Parquet tables and write the results to new directories."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.llm.cotraining import classify_quality
from tallyard.llm.decontamination import drop_contaminated
from tallyard.llm.derivatives import derive_from_files, read_archives, write_records
from tallyard.llm.extraction import extract_main_text, infer_wrappers
from tallyard.llm.packing import assemble_sequences, pack_pieces
from tallyard.llm.pii import redact_pii
from tallyard.llm.repeats import remove_repeats, repeat_groups
from tallyard.llm.repetition import drop_repetitive
from tallyard.llm.simhash import drop_near_duplicates
from tallyard.llm.substrings import remove_repeated_windows
from tallyard.llm.tokens import token_pieces
from tallyard.sources.files import write_outputs

JobOutputs = dict[str, DataFrame]


def derive_archives(
    spark: SparkSession, source: str, output: str, tolerate_broken: bool = False
) -> JobOutputs:
    """Convert WARC files into ``metadata`` and ``conversion`` WARC files and a ``records`` table.

    A ``.gz`` file that cannot be fully read fails the job unless ``tolerate_broken`` is set.
    ``unused_files`` lists files that produced no rows because they are unreadable or have no response.
    """
    files_df = read_archives(spark, source).select("path")
    outputs = write_outputs(
        output, {"records": derive_from_files(spark, source, tolerate_broken)}
    )
    for warc_type in ("metadata", "conversion"):
        write_records(
            outputs["records"].filter(f"warc_type = '{warc_type}'"),
            f"{output}/{warc_type}",
        )
    unused_df = files_df.join(
        outputs["records"].select("path").distinct(), "path", "left_anti"
    )
    return outputs | write_outputs(output, {"unused_files": unused_df})


def extract_articles(spark: SparkSession, source: str, output: str) -> JobOutputs:
    """Infer each host's wrapper from ``(url, html)`` pages and extract the article text."""
    pages_df = spark.read.parquet(source)
    outputs = write_outputs(output, {"wrappers": infer_wrappers(pages_df)})
    articles_df = extract_main_text(pages_df, outputs["wrappers"]).drop("html")
    return outputs | write_outputs(output, {"documents": articles_df})


def filter_repetitive(spark: SparkSession, source: str, output: str) -> JobOutputs:
    """Filter out documents that are too short or too repetitive."""
    return write_outputs(
        output, {"documents": drop_repetitive(spark.read.parquet(source))}
    )


def score_quality(
    spark: SparkSession, source: str, labels: str, output: str
) -> JobOutputs:
    """Train on ``(doc_id, quality, toxic)`` labels, then score and classify every document."""
    scored_df = classify_quality(spark.read.parquet(source), spark.read.parquet(labels))
    return write_outputs(output, {"documents": scored_df})


def deduplicate(
    spark: SparkSession,
    source: str,
    output: str,
    shingle_words: int = 3,
    max_distance: int = 3,
) -> JobOutputs:
    """Keep one document from each group of near-duplicates."""
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(source), shingle_words, max_distance
    )
    return write_outputs(output, {"documents": deduplicated_df})


def list_repeats(
    spark: SparkSession, source: str, output: str, min_length: int = 200
) -> JobOutputs:
    """List the repeated byte strings in the corpus, with all their occurrences."""
    return write_outputs(
        output, {"repeats": repeat_groups(spark.read.parquet(source), min_length)}
    )


def cut_repeated_bytes(
    spark: SparkSession, source: str, output: str, min_length: int = 200
) -> JobOutputs:
    """Remove repeated byte strings from every document and write the remainder as ``kept_bytes``."""
    deduplicated_df = remove_repeats(spark.read.parquet(source), min_length)
    return write_outputs(output, {"documents": deduplicated_df.drop("text")})


def cut_repeated_words(
    spark: SparkSession, source: str, output: str, window_words: int = 35
) -> JobOutputs:
    """Remove repeated word sequences from every document's text."""
    deduplicated_df = remove_repeated_windows(
        spark.read.parquet(source), window_words
    ).drop("text")
    return write_outputs(
        output, {"documents": deduplicated_df.withColumnRenamed("kept_text", "text")}
    )


def decontaminate(
    spark: SparkSession,
    source: str,
    benchmark: str,
    output: str,
    window_words: int = 10,
) -> JobOutputs:
    """Filter out documents that overlap with any item of an ``(item_id, text)`` benchmark."""
    documents_df = spark.read.parquet(source)
    benchmark_df = spark.read.parquet(benchmark)
    return write_outputs(
        output,
        {"documents": drop_contaminated(documents_df, benchmark_df, window_words)},
    )


def redact(spark: SparkSession, source: str, output: str) -> JobOutputs:
    """Replace PII in every document with placeholders."""
    redacted_df = redact_pii(spark.read.parquet(source), length_col="n_chars")
    return write_outputs(output, {"documents": redacted_df})


def pack(
    spark: SparkSession,
    source: str,
    output: str,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> JobOutputs:
    """Tokenise the documents and pack the token ids into full training ``sequences``."""
    chunks_df = token_pieces(
        spark.read.parquet(source), capacity, tokenizer_file, end_id
    )
    return write_outputs(
        output, {"sequences": assemble_sequences(pack_pieces(chunks_df, capacity))}
    )


JOBS = (
    derive_archives,
    extract_articles,
    filter_repetitive,
    score_quality,
    deduplicate,
    list_repeats,
    cut_repeated_bytes,
    cut_repeated_words,
    decontaminate,
    redact,
    pack,
)
