"""A two-class sentiment classifier trained with MLlib.

The saved pipeline carries its own text preparation: a SQL stage applies the
training cleaner and stop-word removal to raw text, so a post is scored with
exactly the preparation the model was trained on. The fitted stages
(tokenizer, hashed word presence, logistic regression) are fitted on
prepared training sentences only; the test split never reaches ``fit``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.labels import GATE_THRESHOLD, id_to_label
from tidings.functions.text import clean_text_sql, remove_stop_words_sql
from tidings.operators.posts import parse_posts

NUM_FEATURES = 1 << 18


def preparation_stage(stop_words: list[str], text_col: str = "text",
                      out_col: str = "sentence") -> SQLTransformer:
    """SQL stage: raw text -> cleaned (Unicode rules), stop words removed."""
    expr = remove_stop_words_sql(clean_text_sql(f"`{text_col}`", unicode=True), stop_words)
    return SQLTransformer(statement=f"SELECT *, {expr} AS `{out_col}` FROM __THIS__")


def feature_pipeline(reg_param: float = 0.03, max_iter: int = 100) -> Pipeline:
    """sentence -> words -> hashed word presence -> logistic regression on label_id.

    Word presence (binary term frequency) over single words scored best among
    the hashed feature sets tried (with IDF, counts, bigrams) on a slice of the
    training rows that was left out of the fit.
    """
    return Pipeline(stages=[
        RegexTokenizer(inputCol="sentence", outputCol="tokens", pattern=" ",
                       toLowercase=False, minTokenLength=1),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True),
        LogisticRegression(featuresCol="features", labelCol="label_id",
                           regParam=reg_param, elasticNetParam=0.0, maxIter=max_iter),
    ])


def fit_classifier(train: DataFrame, stop_words: list[str], **params) -> PipelineModel:
    """Fit on prepared training rows (sentence, label_id); return raw-text -> prediction model."""
    fitted = feature_pipeline(**params).fit(train.select("sentence", "label_id"))
    return PipelineModel(stages=[preparation_stage(stop_words), *fitted.stages])


def predict_sentences(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Predictions for already prepared sentences (skips the preparation stage)."""
    return PipelineModel(stages=model.stages[1:]).transform(df)


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a saved classifier; a missing or broken model fails the job here."""
    return PipelineModel.load(path)


def score_texts(model: PipelineModel, df: DataFrame, text_col: str = "text",
                threshold: float = GATE_THRESHOLD) -> DataFrame:
    """Add prepared text, label, confidence score and gated lower-case sentiment.

    Empty prepared text gets no prediction: null label and score, ``unknown``.
    """
    staged = df.withColumnRenamed(text_col, "text") if text_col != "text" else df
    scored = model.transform(staged)
    prob = vector_to_array(F.col("probability"))
    label = id_to_label(F.col("prediction").cast("int"))
    score = F.array_max(prob)
    empty = F.col("sentence") == ""
    out = scored.select(
        *[F.col(c) for c in df.columns if c != text_col],
        F.col("sentence").alias("prepared"),
        F.when(~empty, label).alias("label"),
        F.when(~empty, score).alias("score"))
    sentiment = (F.when(F.col("label").isNull(), F.lit("unknown"))
                 .when(F.col("score") > F.lit(threshold), F.lower(F.col("label")))
                 .otherwise(F.lit("neutral")))
    return out.withColumn("sentiment", sentiment)


def score_posts(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Valid posts of a batch or stream of records, scored by a model."""
    posts = parse_posts(records, keep=("msg_partition", "msg_offset"))
    return score_texts(model, posts.select("msg_partition", "msg_offset", "tweet"), text_col="tweet")
