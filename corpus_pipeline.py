"""Pipeline from raw documents to training token ids: quality filtering, exact and near dedup, mixing and tokenization.

Each stage takes the session, the previous stage's output and the input directory. All stages except the last preserve
their input columns. See the individual operators for how nulls, ties and duplicates are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upswell.llm import bpe
from upswell.llm.columns import utf8
from upswell.llm.exact_dedup import drop_exact_duplicates
from upswell.llm.frames import apply_preserving_columns, materialize_to_scratch
from upswell.llm.mixing import mix_sources
from upswell.llm.quality import apply_quality_rules
from upswell.llm.recipe import MIXTURE, RANK_FILE, read_table
from upswell.llm.simhash import drop_near_duplicates
from upswell.llm.vocabulary import resolve_tokenizer_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and strip boilerplate lines from the rest."""
    cleaned_columns = {
        "text": F.col("clean_text"),
        "n_chars": F.length("clean_text").cast("long"),
    }
    return apply_preserving_columns(
        docs, lambda df: apply_quality_rules(df).filter("kept"), cleaned_columns
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates by text, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates by SimHash fingerprint, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Upsampled documents appear as duplicate rows."""
    return apply_preserving_columns(docs, lambda df: mix_sources(df, MIXTURE))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids`` and ``n_tokens``; ``round_trip_ok`` is true if the ids decode back to the text."""
    encoded_df = bpe.round_trip(docs, resolve_tokenizer_path(RANK_FILE))
    derived_columns = {
        "n_tokens": F.size("ids").cast("long"),
        "round_trip_ok": F.col("decoded") == utf8(),
    }
    return encoded_df.withColumns(derived_columns).drop("text", "decoded")


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("mix_sources", mix),
    ("bpe_encode_decode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing to shared scratch storage between stages."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(
            spark, materialize_to_scratch(docs) if stage_index else docs, sf_dir
        )
    return docs
