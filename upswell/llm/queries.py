"""Predefined queries that each run one operator over a full input table and report digests instead of raw text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upswell.llm import bpe
from upswell.llm.chat_format import ChatTemplate, format_conversations
from upswell.llm.chat_layouts import canonical_turns
from upswell.llm.exact_dedup import exact_duplicates
from upswell.llm.html_examples import generate_example_pages
from upswell.llm.html_extraction import extract_main_text, fit_extractor
from upswell.llm.language_id import fit_language_model, identify_language
from upswell.llm.mixing import plan_mix
from upswell.llm.quality import apply_quality_rules
from upswell.llm.recipe import (
    END_OF_DOCUMENT,
    MIXTURE,
    RANK_FILE,
    TOKENIZER_FILE,
    read_table,
)
from upswell.llm.repeats import remove_duplicate_substrings
from upswell.llm.simhash import find_near_duplicates
from upswell.llm.token_files import read_documents, write_tokens
from upswell.llm.vocabulary import resolve_tokenizer_path
from upswell.scratch import scratch_path


def chat_digests(
    records_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format chat records in any supported layout, then parse the output and return its counts and digests."""
    formatted_df = format_conversations(canonical_turns(records_df), template)
    parsed_df = formatted_df.select(
        "conv_id",
        template.read_turns(F.col("formatted")).alias("turns"),
        template.read_masked(F.col("formatted"), F.col("loss_spans")).alias("masked"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.concat_ws("", serialized_turns)).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        _sha256("masked").alias("loss_sha256"),
        "formatted_chars",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, boilerplate removal counts and filter flags."""
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_cols = [
        "base_failed",
        "kept",
        "depleted",
        "n_removed_lines",
        "n_removed_chars",
    ]
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id", *signal_cols, *result_cols
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of four folds, flagged ``held_out``, is excluded from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = fit_language_model(docs_df.filter(~F.col("held_out")))
    return identify_language(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the ID of the document to retain."""
    groups_df = exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte substrings, and a digest of the remainder."""
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), MIXTURE)
    sampled_words = F.col("size") * F.col("copies")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "rate",
        "copies",
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to compressed token files, then read back each document's offset and checksum."""
    path = scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    write_tokens(
        read_table(spark, data_dir, "documents"), path, tokenizer_path, END_OF_DOCUMENT
    )
    return read_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    extracted_df = extract_main_text(
        read_table(spark, data_dir, "pages"),
        fit_extractor(generate_example_pages(spark)),
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token IDs and decoded bytes."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(RANK_FILE, tokenizer_dir),
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(" ", F.col("ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    groups_df = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "group_size"
    )


def _sha256(column: Column | str) -> Column:
    return F.sha2(column, 256)
