"""Text quality from an interpolated modified Kneser-Ney model of trusted text.

The model predicts each word from the ones before it. Its counts are Spark tables with a row per
n-gram, and joins between them give a likelihood to every n-gram that occurs in the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.llm.language import held_out
from arealens.llm.stages import small_side, stored

ORDER = 3
# Scripts written without spaces: each character counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
# A word, or a run of marks, which tell prose from debris as well as words do.
WORD = rf"[{UNSPACED}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]+|[^\p{{L}}\p{{M}}\p{{N}}\s]+"


def _names(order: int) -> list[str]:
    return [f"w{k}" for k in range(1, order + 1)]


def ngrams(texts: DataFrame, order: int, *kept: str) -> DataFrame:
    """A row for every run of ``order`` words of ``text``: the columns ``kept``, and the words' hashes w1, w2, ...

    Two words with one 64-bit hash count as the same; that shifts a likelihood, it drops nothing.
    """
    words = F.transform(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    runs = F.greatest(F.size("words") - (order - 1), F.lit(0))
    zipped = F.arrays_zip(*[F.slice("words", k, runs) for k in range(1, order + 1)])
    return texts.select(*kept, words.alias("words")).select(*kept, F.inline(zipped).alias(*_names(order)))


def discount(counts: DataFrame) -> Column:
    """What is taken off an n-gram seen once, twice or more often, from how many of each there are."""
    few = counts.filter("seen between 1 and 4").groupBy("seen").agg(F.count("*").alias("n"))
    n = {r["seen"]: r["n"] for r in few.collect()}
    one, two = n.get(1, 0), n.get(2, 0)
    share = one / (one + 2 * two) if one else 0.5
    off = []
    for times in (1, 2, 3):
        here, above = n.get(times, 0), n.get(times + 1, 0)
        estimate = times - (times + 1) * share * above / here if here else times / 2
        off.append(min(max(estimate, 0.05), times - 0.05))
    seen = F.col("seen")
    return F.when(seen >= 3, off[2]).when(seen == 2, off[1]).when(seen == 1, off[0]).otherwise(0.0)


def likelihoods(documents: DataFrame, text_col: str = "text", trusted_col: str = "trusted", order: int = ORDER) -> DataFrame:
    """(w1, w2, ..., log_p): the log-likelihood of the last word of every n-gram of ``documents`` after the others.

    Counts come from the texts that ``trusted_col`` marks, all of them. An order's own estimate is
    discounted and interpolated with the next lower order, whose counts are the numbers of words an
    n-gram follows; the lowest order rests on a uniform choice among all words of the corpus.
    """
    names = _names(order)
    texts = documents.select(F.col(text_col).cast("string").alias("text"), F.coalesce(trusted_col, F.lit(False)).cast("long").alias("trusted"))
    counts = [stored(ngrams(texts, order, "trusted").groupBy(names).agg(F.sum("trusted").alias("seen")), "grams")]
    for k in range(1, order):
        counts.append(stored(counts[-1].groupBy(names[k:]).agg(F.count_if(F.col("seen") > 0).alias("seen")), "grams"))
    words = counts[-1].withColumn("off", discount(counts[-1]))
    whole = words.agg(F.sum("seen").alias("total"), F.sum("off").alias("spare"), F.count("*").alias("words")).first()
    lower = None
    for k in reversed(range(order)):
        grams = counts[k].withColumn("off", discount(counts[k]))
        if lower is None:
            grams = grams.select("*", *[F.lit(v).alias(c) for c, v in (("total", whole["total"]), ("spare", whole["spare"]))])
            grams = grams.withColumn("lower", F.lit(1 / max(whole["words"], 1)))
        else:
            context = names[k:-1]
            contexts = grams.filter("seen > 0").groupBy(context).agg(F.sum("seen").alias("total"), F.sum("off").alias("spare"))
            grams = grams.join(contexts, context, "left").join(lower, names[k + 1 :])
        own = (F.col("seen") - F.col("off") + F.col("spare") * F.col("lower")) / F.col("total")
        chance = F.when(F.col("total") > 0, own).otherwise(F.col("lower"))
        lower = stored(grams.select(*names[k:], chance.alias("lower")), "chances")
    return lower.select(*names, F.log("lower").alias("log_p"))


def perplexities(documents: DataFrame, chances: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """(id, perplexity): the perplexity per word of every text with at least as many words as an n-gram.

    The n-grams of the texts meet their likelihoods in a join on the n-gram. A very frequent one has a
    single likelihood, so Spark splits its rows over several tasks; sums are taken before rows move on.
    Rows that repeat an id count as one text.
    """
    order = len(chances.columns) - 1
    gram = F.xxhash64(*_names(order)).alias("gram")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rated = ngrams(texts, order, "id").select("id", gram).join(chances.select(gram, F.col("log_p").cast("float")), "gram")
    return rated.groupBy("id").agg(F.exp(-F.avg("log_p")).alias("perplexity"))


def classify(
    documents: DataFrame,
    trusted: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    quantile: float = 0.98,
) -> DataFrame:
    """(id, language, perplexity, threshold, good): whether each text reads like the trusted ones of its language.

    ``trusted`` holds ids of texts to learn from. A fifth of them are left out of the model. The
    ``quantile`` of their perplexities is each language's threshold. A language without any, or a null
    one, takes the threshold of all together.
    Texts too short for a perplexity, null ones and those without an id are good, and so is everything
    if nothing is trusted.
    """
    ids = trusted.select(F.col(id_col).alias("trusted_id")).filter("trusted_id is not null").distinct()
    marked = documents.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    ).join(small_side(ids), F.col("id") == F.col("trusted_id"), "left")
    known = F.col("trusted_id").isNotNull()
    marked = marked.select("id", "lang", "text", (known & ~held_out("id")).alias("trusted"), (known & held_out("id")).alias("judge"))
    found = perplexities(marked.filter("id is not null"), likelihoods(marked))
    scored = stored(marked.select("id", "lang", "judge").join(found, "id", "left"), "perplexities")
    judges = scored.filter("judge")
    limits = judges.groupBy("lang").agg(F.percentile_approx("perplexity", quantile, 10_000).alias("own"))
    overall = judges.agg(F.percentile_approx("perplexity", quantile, 10_000).alias("p")).first()["p"]
    limit = F.coalesce("own", F.lit(overall).cast("double"))
    return scored.join(small_side(limits), "lang", "left").select(
        F.col("id").alias(id_col), F.col("lang").alias(lang_col), "perplexity", limit.alias("threshold"),
        F.coalesce(F.col("perplexity") <= limit, F.lit(True)).alias("good"),
    )
