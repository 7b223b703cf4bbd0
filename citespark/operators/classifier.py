"""A learned fallback for authorships the matching rules leave unclassified.

Confidently attributed authorships (a department named in their text, or a
manual override) are labelled examples: their affiliation text is the input
and the unit the label.  A multinomial logistic regression over hashed word
and word-pair counts is trained with Spark ML (distributed L-BFGS passes
over the examples) and predicts a unit for every authorship still needing
review that has text.  Predictions are suggestions for the review list,
never credit.  A discriminative model is used because affiliation texts
share most of their words ("Department of ... University") and name
several units at once, which a naive Bayes model weighs badly.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citespark.operators.affiliations import AUTH_KEY

NUM_FEATURES = 1 << 12
MAX_ITER = 30


def authorship_text(authorships: DataFrame) -> DataFrame:
    """One text per authorship: its affiliation strings joined by ' | '."""
    return authorships.select(
        *AUTH_KEY, "author_id", F.array_join(F.coalesce("raw_affiliations", F.array()), " | ").alias("text")
    )


def training_examples(authorships: DataFrame, classification: DataFrame) -> DataFrame:
    """Texts labelled with the unit of an override or of a single department match.

    Authorships whose text names several departments carry no single label
    and are left out of training.
    """
    labelled = classification.where(F.col("method").isin("department", "override") & F.col("unit").isNotNull())
    label = (
        labelled.groupBy(*AUTH_KEY)
        .agg(F.count_distinct("unit").alias("_n"), F.min("unit").alias("label"))
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    return authorship_text(authorships).join(label, list(AUTH_KEY)).where(F.length(F.trim("text")) > 0)


def department_model(reg: float = 0.001) -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    both = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES)
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="y", regParam=reg, maxIter=MAX_ITER, family="multinomial")
    return Pipeline(stages=[tokens, pairs, both, tf, indexer, lr])


def fit_department_model(examples: DataFrame) -> PipelineModel:
    return department_model().fit(examples)


def predict_units(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Predicted unit and its posterior probability for each text."""
    labels = model.stages[4].labels
    decode = IndexToString(inputCol="prediction", outputCol="predicted_unit", labels=labels)
    scored = decode.transform(model.transform(texts.withColumn("label", F.lit(None).cast("string"))))
    prob = F.array_max(vector_to_array(F.col("probability")))
    return scored.select(*AUTH_KEY, "author_id", "text", "predicted_unit", prob.alias("probability"))


def learned_department_classifier(authorships: DataFrame, classification: DataFrame) -> DataFrame:
    """Suggested units for authorships needing review that carry text."""
    model = fit_department_model(training_examples(authorships, classification))
    review = classification.where(F.col("method") == "needs_review").select(*AUTH_KEY).distinct()
    texts = authorship_text(authorships).join(review, list(AUTH_KEY), "left_semi").where(F.length(F.trim("text")) > 0)
    return predict_units(model, texts).drop("text")
