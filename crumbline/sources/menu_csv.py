"""Read the product list from semicolon-separated, fully quoted CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crumbline.sources.ordered_files import number_across_files

# Header names of the product export, and the raw column each becomes.
MENU_CSV_COLUMNS = {"ITEM_ID": "item_id", "ITEM_NOME": "item_nome", "ITEM_PRECO_CENTS": "item_preco_cents"}

# A token no export contains: Spark turns fields equal to ``nullValue``
# into NULL, so the default (the empty string) would also turn a quoted
# empty field into NULL.  With this sentinel only an unquoted empty field
# (which the parser reports as the sentinel) becomes NULL.
_NO_VALUE = "\u0000<absent>\u0000"


def read_menu_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every CSV file under ``path`` as text, with their source position.

    Files have a header, ``;`` separators and double quotes (inner quotes
    doubled); quoted values may hold separators, quotes, tabs and
    newlines.  Every column is read as text and bound by its header name;
    files whose headers differ fail the job.
    A quoted empty field gives ``''`` and an unquoted one NULL.  ``src_pos``
    counts data lines from 1 over files in name order, then line order.
    A whole file is parsed by one task (quoted newlines make files
    unsplittable), so parallelism comes from the number of files.
    """
    reader = spark.read.options(
        sep=";", header=True, quote='"', escape='"', multiLine=True, mode="FAILFAST", encoding="UTF-8", nullValue=_NO_VALUE,
    )
    names = reader.csv(path).columns
    # Columns bind by position, so each file's own header is compared with these names.
    raw = reader.option("enforceSchema", False).schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).csv(path)
    missing = [h for h in MENU_CSV_COLUMNS if h not in raw.columns]
    if missing:
        raise ValueError(f"CSV header lacks {missing}")
    shaped = raw.select(
        *[F.col(h).cast("string").alias(c) for h, c in MENU_CSV_COLUMNS.items()],
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_line"),
    )
    numbered = number_across_files(shaped, "_file", "_line")
    return numbered.select("src_pos", *MENU_CSV_COLUMNS.values())
