"""Filter and mix a corpus for training, stage by stage.

Each stage is a function of the session, the documents its predecessor kept
and the folder of tables. All stages keep the columns of ``documents``; the
last adds the number of each copy. Between stages the documents are written to
shared storage, so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import contamination, language, mixing, repeated_spans, similar_documents
from marketlake.llm.frames import shared_folder

#: A score must lie this far above chance, on the way to certainty, to tell anything.
ABOVE_CHANCE = 1 / 15


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language can be told; learned from the labelled ones.

    Documents without text go. With fewer known languages chance alone gives
    higher scores, so the limit follows their number.
    """
    model = language.fit_language_model(docs)
    chance = 1 / max(1, len(model.languages))
    least = chance + (1 - chance) * ABOVE_CHANCE
    found = language.identify_languages(docs, model)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= least)).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar_documents.one_of_each_group(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur earlier; documents of which nothing is left go.

    Lines and indents of what is left stay. Documents without text stay too.
    """
    cut = repeated_spans.remove_repeated_spans(docs, layout=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    kept = cut.where("n_removed < n_words OR n_words = 0").withColumn("text", text)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def outside_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the benchmark does not contaminate."""
    return contamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents by source so that small sources weigh more, in random order."""
    return mixing.mix_sources(docs, mixing.source_rates(docs), seed=17)


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmark", outside_benchmark),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
