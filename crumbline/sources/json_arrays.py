"""Read JSON exports where each document is one top-level array of objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crumbline.sources.ordered_files import number_across_files

CUSTOMER_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("nome", T.StringType()),
    T.StructField("deletado", T.StringType()),
    T.StructField("dt_delete", T.StringType()),
])


def parse_json_arrays(docs: DataFrame, name_col: str, body_col: str, element: T.StructType = CUSTOMER_RECORD) -> DataFrame:
    """One row per array element of the documents in ``body_col``, in order of ``name_col`` and then of the array.

    ``posexplode`` keeps the array positions, so ``src_pos`` counts elements
    from 1.  A document that is not one JSON array, and nothing else, fails
    the job.
    """
    # The parser stops at the end of the first value.  So each document is parsed as one entry of a larger
    # value, whose next entry, named by the document's digest, is only found there if the document is whole.
    digest = F.sha2(body_col, 256)
    wrapped = F.concat(F.lit('[{"document":'), body_col, F.lit('},{"'), digest, F.lit('":null}]'))
    entries = F.from_json(wrapped, T.ArrayType(T.MapType(T.StringType(), T.ArrayType(element))), {"mode": "FAILFAST"})
    parsed = docs.select(F.col(name_col).alias("_name"), digest.alias("_digest"), entries.alias("_entries"))
    keys = F.transform("_entries", lambda entry: F.map_keys(entry))
    whole = keys == F.array(F.array(F.lit("document")), F.array("_digest"))
    records = F.when(whole, F.try_element_at(F.get("_entries", F.lit(0)), F.lit("document")))
    refused = F.raise_error(F.concat(F.lit("not one JSON array: "), F.col("_name").cast("string")))
    exploded = parsed.select("_name", F.posexplode(F.coalesce(records, refused)).alias("_pos", "_rec"))
    numbered = number_across_files(exploded, "_name", "_pos")
    return numbered.select("src_pos", *[F.col(f"_rec.{f.name}").alias(f.name) for f in element.fields])


def read_json_arrays(spark: SparkSession, path: str, element: T.StructType = CUSTOMER_RECORD) -> DataFrame:
    """The elements of every document under ``path``, one file each, as :func:`parse_json_arrays` gives them."""
    docs = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("_file"), F.col("value").alias("_doc")
    )
    if len(docs.inputFiles()) != docs.count():
        raise ValueError(f"an empty document under {path}")
    return parse_json_arrays(docs, "_file", "_doc", element)
