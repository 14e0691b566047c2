"""Pipeline from raw documents to training token files: filter, deduplicate, decontaminate, mix and tokenize.

Every stage takes a SparkSession, the previous stage's output and the input table directory. All but the last return
unmodified ``documents`` rows, including any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.jaccard_join import JaccardJoin
from tidemark.llm.mixing import mix
from tidemark.llm.quality import drop_low_quality, train_quality_model
from tidemark.llm.queries import export_and_verify
from tidemark.llm.tables import read_table
from tidemark.session import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristic rules or the quality classifier, including null and empty texts."""
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate identical rows."""
    return JaccardJoin(docs).survivors()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampling duplicates rows, keeping the same id."""
    return mix(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows to token files, then read them back and return each row's location and checksum."""
    return export_and_verify(docs, folder or str(create_scratch_folder(spark)))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared scratch directory.

    Token files are written to ``token_dir``. If it is omitted, they exist only for the lifetime of the application.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        options = {"folder": token_dir} if stage is write_tokens else {}
        stage_df = stage(spark, docs, sf_dir, **options)
        stage_df.write.parquet(str(scratch_dir / name))
        docs = spark.read.schema(stage_df.schema).parquet(str(scratch_dir / name))
    return docs
