"""URL filter: rules first, then character models of accepted and rejected URLs.

Everything here is made of DataFrame operations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .tables import corpus_table

ORDER = 4  # characters of context at most
PULL = 4.0  # observations that the shorter context's estimate is worth
GRAMS = 1 << 16  # character strings in a model at most
PIECE = 1000  # characters of an address taken apart at once
START, END = "\x02", "\x03"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
         Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct of the name and verdict of the longest rule that fits, or NULL."""
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(urls: DataFrame) -> DataFrame:
    """Each character of each address together with its 0 to ORDER characters of context: ``gram``.

    An address begins with ORDER start marks and ends with an end mark, so its
    first characters and its end are predicted too. Long addresses are taken
    apart piece by piece; a gram row carries no more of its address than the
    other columns of ``urls``.
    """
    marked = F.concat(F.lit(START * ORDER), "address", F.lit(END))
    pieces = F.regexp_extract_all(marked, F.lit(f"(?s)(?=(.{{1,{PIECE + ORDER}}})).{{1,{PIECE}}}"), F.lit(1))
    kept = [c for c in urls.columns if c != "address"]
    cut = urls.select(*kept, F.explode(pieces).alias("_piece")).where(F.length("_piece") > ORDER)
    chars = cut.select(*kept, F.split("_piece", "").alias("_chars"), F.length("_piece").alias("_n"))
    ends = F.sequence(F.lit(ORDER), F.col("_n") - 1)
    own = F.flatten(F.transform(ends, lambda i: F.array(*(
        F.concat(*(F.get("_chars", i - back) for back in range(size, -1, -1))) for size in range(ORDER + 1)))))
    return chars.select(*kept, F.explode(own).alias("gram"))


class UrlModel(NamedTuple):
    """Log ratio of an address's chances as an accepted and as a rejected one, as a sum.

    ``grams`` has ``gram`` and what each of its occurrences adds (``share``);
    ``each`` is added for every character and the end, ``once`` for the start.
    """

    grams: DataFrame
    each: float
    once: float


def fit_url_model(urls: DataFrame, grams: int = GRAMS) -> UrlModel:
    """Interpolated models of variable order for accepted and for rejected addresses.

    ``urls`` has ``address`` and ``accepted`` (boolean). The chance of a
    character after a context mixes its own frequency there with its chance
    after the next shorter context, which counts as ``PULL`` observations;
    without context it is mixed with an even chance for 256 characters. The
    model holds the ``grams`` most frequent strings of context and character, so
    contexts are long where the addresses bear it and its size is bounded.

    A known string replaces what the shorter one says about its character. A
    context in which the character is new leaves only its back-off weight. Both
    are kept as differences to the shorter string, so an address's log ratio is
    a plain sum over its strings.
    """
    spark = urls.sparkSession
    counts = _grams(urls.select("accepted", "address")).groupBy("gram").agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    counts = materialize(spark, counts.withColumn("size", F.length("gram"))
                         .orderBy(F.desc(F.col("yes") + F.col("no")), "size", "gram").limit(grams), "grams")
    contexts = counts.groupBy(F.expr("left(gram, size - 1)").alias("context")).agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
    contexts = materialize(spark, contexts.withColumn("weight", F.ln((F.col("all_no") + PULL) / (F.col("all_yes") + PULL))), "contexts")
    shares, last = contexts.select(F.col("context").alias("gram"), F.col("weight").alias("share")), None
    for size in range(1, ORDER + 2):
        own = (counts.where(F.col("size") == size).withColumn("context", F.expr("left(gram, size - 1)"))
               .join(contexts, "context"))
        if last is None:
            own = own.select("*", F.lit(1 / 256).alias("low_yes"), F.lit(1 / 256).alias("low_no"))
        else:
            shorter = last.select(F.col("gram").alias("shorter"), F.col("p_yes").alias("low_yes"), F.col("p_no").alias("low_no"))
            own = own.join(shorter, F.expr("substr(gram, 2)") == F.col("shorter"))
        last = materialize(spark, own.select(
            "gram", ((F.col("yes") + PULL * F.col("low_yes")) / (F.col("all_yes") + PULL)).alias("p_yes"),
            ((F.col("no") + PULL * F.col("low_no")) / (F.col("all_no") + PULL)).alias("p_no"),
            F.ln(F.col("low_yes") / F.col("low_no")).alias("low"), "weight"), "chances")
        shares = shares.unionByName(last.select("gram", (F.ln(F.col("p_yes") / F.col("p_no")) - F.col("low") - F.col("weight")).alias("share")))
    shares = materialize(spark, shares.groupBy("gram").agg(F.sum("share").alias("share")), "shares")
    marks = [START * n for n in range(1, ORDER + 1)]
    each, once = shares.agg(F.sum(F.when(F.col("gram") == "", F.col("share"))), F.sum(F.when(F.col("gram").isin(marks), F.col("share")))).first()
    return UrlModel(shares, each or 0.0, once or 0.0)


def score_urls(urls: DataFrame, model: UrlModel) -> DataFrame:
    """``id, score`` for ``urls`` (``id``, ``address``): log ratio per character, the end counted as one.

    The model goes to every task, so the strings of an address meet it where
    they are cut and are summed up there.
    """
    summed = (_grams(urls.select("id", "address")).join(F.broadcast(model.grams), "gram")
              .groupBy("id").agg(F.sum("share").alias("share")))
    per = F.length("address") + 1
    return urls.join(summed, "id", "left").select("id", (model.each + (model.once + F.coalesce("share", F.lit(0.0))) / per).alias("score"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score that best splits held-out URLs: the mean of both sides' error rates is lowest.

    ``scored`` has ``score`` and ``accepted``. Scores are counted in
    steps of 0.01, so the driver reads a short table. Without both kinds: 0.
    """
    step = F.round(F.col("score") * 100).cast("int").alias("step")
    rows = sorted(scored.groupBy(step).agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
                  .where("step is not null").collect())
    all_yes, all_no = sum(r["yes"] for r in rows), sum(r["no"] for r in rows)
    if not all_yes or not all_no:
        return 0.0
    best, found, lost, caught = 2.0, 0.0, 0.0, 0.0
    for row, after in zip(rows, [*rows[1:], rows[-1]]):
        lost, caught = lost + row["yes"] / all_yes, caught + row["no"] / all_no
        if lost + 1 - caught < best:
            best, found = lost + 1 - caught, (row["step"] + after["step"]) / 200
    return found


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every page.

    The longest fitting rule decides. URLs that rules decide also teach the
    model what accepted and rejected addresses look like, and it decides the
    others: ``allow`` if the mean log ratio of an address (host and path) is
    above a threshold set on a quarter of the taught addresses, which the model
    doesn't learn from. A URL that is NULL or has no ``://`` has an empty host
    and path, fits no rule and is judged as an empty address. If the rules
    teach only one verdict, or none, the threshold is 0 and an unclear URL is
    allowed. Each distinct address is learned and scored once, so hosts with
    many pages and repeated rows cost nothing more.
    """
    spark = pages.sparkSession
    split = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
             .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
             .withColumn("address", F.concat("host", "path")))
    addresses = split.groupBy("address").agg(F.first("_rule.verdict").alias("verdict"))
    addresses = materialize(spark, addresses.withColumn("id", F.monotonically_increasing_id()), "urls")
    taught = (addresses.where("verdict is not null")
              .select("id", "address", (F.col("verdict") == "allow").alias("accepted")))
    held_out = F.crc32(F.col("address").cast("binary")) % 4 == 0
    scores = materialize(spark, score_urls(addresses, fit_url_model(taught.where(~held_out))), "scores")
    threshold = calibrated_threshold(taught.where(held_out).join(scores, "id"))
    scores = addresses.select("id", "address").join(scores, "id").select("address", "score")
    score = F.coalesce(F.col("score"), F.lit(0.0))
    return (split.join(scores, "address", "left")
            .select("page_id", "host", "path", F.col("_rule.name").alias("rule"),
                    F.coalesce("_rule.verdict", F.when(score >= threshold, "allow").otherwise("block")).alias("verdict"),
                    score.alias("score")))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(corpus_table(spark, root, "pages"))
