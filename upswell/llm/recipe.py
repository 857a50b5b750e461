"""Input table schemas and configuration shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from upswell.llm.mixing import Mixture

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

MIXTURE = Mixture(weights=(5, 2, 1), budget=1.5, max_rate=2)
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` and conform it to its schema in ``SCHEMAS``, dropping extra columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet").to(
        StructType.fromDDL(SCHEMAS[table_name])
    )
