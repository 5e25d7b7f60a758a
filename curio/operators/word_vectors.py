"""Word vectors learned from the words that stand near each other, by random indexing.

Every word has fixed random signs, taken from its hash and a seed. A word's
vector is the weighted sum of the signs of all words near it, itself included,
scaled to a fixed length. So words used alike get like vectors. The sums are of
whole numbers, which come out the same in any order: equal seeds give equal
vectors however the texts are spread, and all tasks learn at once.
"""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.session import new_work_dir

#: Signs taken from one 64-bit hash.
_BITS = 50


def learn_vectors(token_lists: DataFrame, tokens_col: str, size: int, window: int, seed: int) -> DataFrame:
    """(word, vector) of every token; ``window`` is how far apart words still count as near."""
    lists = token_lists.groupBy(F.col(tokens_col).alias("tokens")).agg(F.count("*").alias("n"))
    near = f"transform(tokens, (w, i) -> named_struct('word', w, 'near', slice(tokens, greatest(1, i + 1 - {window}), least(i, {window}) + 1 + {window})))"
    pairs = lists.select("n", F.inline(F.expr(near))).select("word", F.explode("near").alias("beside"), "n")
    # Logarithms keep the most frequent neighbours from drowning all others.
    pairs = pairs.groupBy("word", "beside").agg(F.sum("n").alias("n")).withColumn("weight", F.round(1000 * F.log2(F.col("n") + 1)).cast("long"))
    hashes = [F.xxhash64("beside", F.lit(seed), F.lit(k)).alias(f"h{k}") for k in range(-(-size // _BITS))]
    signs = [F.expr(f"sum(if(getbit(h{k // _BITS}, {k % _BITS}) = 1, weight, -weight))") for k in range(size)]
    sums = pairs.select("word", "weight", *hashes).groupBy("word").agg(F.array(*signs).alias("sums"))
    length = F.sqrt(F.aggregate("sums", F.lit(0.0), lambda total, x: total + x * x) / size)
    return sums.select("word", F.transform("sums", lambda x: F.when(length > 0, x / length).otherwise(0.0).cast("float")).alias("vector"))


def fit_word_vectors(token_lists: DataFrame, tokens_col: str, output_col: str, size: int, window: int, seed: int) -> Word2VecModel:
    """Spark's model for mean word vectors, with vectors from ``learn_vectors``.

    The model is saved as a folder of settings and a table of vectors, so the
    settings of an empty model are joined to the learned table and loaded.
    """
    spark = token_lists.sparkSession
    empty, folder = new_work_dir(spark, "word-vectors"), new_work_dir(spark, "word-vectors")
    settings = Word2Vec(vectorSize=size, windowSize=window, seed=seed, minCount=1, maxIter=1, inputCol=tokens_col, outputCol=output_col)
    settings.fit(spark.createDataFrame([(["word"],)], f"{tokens_col} array<string>")).write().save(empty)
    spark.read.text(f"{empty}/metadata").coalesce(1).write.text(f"{folder}/metadata")
    learn_vectors(token_lists, tokens_col, size, window, seed).write.parquet(f"{folder}/data")
    return Word2VecModel.load(folder)
