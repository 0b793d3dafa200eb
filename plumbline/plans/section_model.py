"""Learn a model's design section from its name and content.

Files whose name carries a section code are labelled by the naming rule; a multinomial naive
Bayes model over hashed token counts (name parts, element categories, family names) then
predicts a section for every file, including those the rule leaves as "other". Features are
built with DataFrame operations per file; training and scoring run in Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline import rules
from plumbline.functions.values import section_of
from plumbline.sources.tables import Sources


# Each name token counts as this many occurrences: the name is the strongest evidence of a
# section, the element categories and families only support it.
NAME_WEIGHT = 20


def file_tokens(src: Sources) -> DataFrame:
    """One row per model file with its bag of tokens.

    Name parts without digits (split on separators) are weighted by NAME_WEIGHT; each distinct element category
    and family of the file counts once, so large models do not outvote their names.
    """
    files = src.model_files.select("file_id", "file_name")
    name_parts = F.split(F.lower(F.coalesce(F.col("file_name"), F.lit(""))), r"[_\-\s.]+")
    # Parts with digits are project, building or revision numbers, not section evidence.
    name_tokens = files.select("file_id", F.explode(name_parts).alias("t")).where(F.col("t").rlike("^[^0-9]+$")).select(
        "file_id", F.concat(F.lit("name:"), "t").alias("t"), F.lit(NAME_WEIGHT).alias("n"))
    elements = src.element_instances.select("file_id", "category_id", "type_id")
    cats = elements.join(src.categories.select("category_id", "category_name"), "category_id").select(
        "file_id", F.concat(F.lit("cat:"), F.col("category_name")).alias("t"))
    fams = elements.join(src.element_types.select("file_id", "type_id", "family_name"), ["file_id", "type_id"]).where(
        F.col("family_name").isNotNull()).select("file_id", F.concat(F.lit("fam:"), F.col("family_name")).alias("t"))
    content = cats.unionByName(fams).distinct().withColumn("n", F.lit(1))
    tokens = name_tokens.unionByName(content)
    bags = tokens.groupBy("file_id").agg(
        F.flatten(F.collect_list(F.array_repeat("t", F.col("n")))).alias("tokens"))
    return files.join(bags, "file_id", "left").select(
        "file_id", section_of("file_name").alias("rule_section"),
        F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"))


def file_section_model(src: Sources, seed: int = 7, folds: int = 5) -> DataFrame:
    """Predicted section and confidence for every file, with the rule's section beside it.

    Labelled files (a section other than "other" and a name) are split by a seeded hash of
    file_id; one fold in `folds` is held out from training.
    """
    data = file_tokens(src)
    labelled = data.where(F.col("rule_section").isNotNull() & (F.col("rule_section") != rules.OTHER_SECTION))
    held_out = F.pmod(F.xxhash64(F.col("file_id"), F.lit(seed)), F.lit(folds)) == 0
    train = labelled.where(~held_out)
    indexer = StringIndexer(inputCol="rule_section", outputCol="label").fit(train)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16)
    nb = NaiveBayes(modelType="multinomial", smoothing=1.0)
    model = Pipeline(stages=[tf, nb]).fit(indexer.transform(train))
    labels = indexer.labels
    scored = model.transform(data)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_section", labels=labels)
    out = to_label.transform(scored)
    return out.select("file_id", "rule_section", "predicted_section",
                      F.array_max(vector_to_array("probability")).alias("confidence"))


def held_out_accuracy(src: Sources, seed: int = 7, folds: int = 5) -> float | None:
    """Share of held-out labelled files whose prediction equals the rule's section."""
    pred = file_section_model(src, seed, folds)
    held = pred.where(F.col("rule_section").isNotNull() & (F.col("rule_section") != rules.OTHER_SECTION)).where(
        F.pmod(F.xxhash64(F.col("file_id"), F.lit(seed)), F.lit(folds)) == 0)
    row = held.agg(F.avg((F.col("predicted_section") == F.col("rule_section")).cast("double")).alias("a")).first()
    return None if row is None else row["a"]
