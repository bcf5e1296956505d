"""Find personal data by plain patterns and by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers of a strict form always
count.  Further spans have a looser form: obfuscated addresses, local phone numbers,
names.  For those, labelers vote on each span: its shape, lists of known words and the
words around it.  Expectation-maximisation over the votes of all documents estimates how
reliable each labeler is, without labelled data.  What follows for each span trains a
logistic classifier, which also sees the span's form and has the last word.

All work on texts and spans is Spark expressions; the driver sees counts of vote patterns.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.context import shared_root

#: Kinds in the order in which spans with one start are listed.
KINDS = ["email", "ip", "card", "phone", "name"]

_LOCAL = "[A-Za-z0-9._%+-]"
# An address can only start where its run of characters starts, or right after the last match:
# trying every later character would take quadratic time on long runs.
_FRESH = rf"(?:\G|(?<!{_LOCAL}))"
_LABEL = "[A-Za-z0-9-]++"

#: Strict forms.  Possessive repeats match the same text as plain ones here, in constant stack.
STRICT = {
    "email": rf"{_FRESH}{_LOCAL}++@{_LABEL}(?:\.{_LABEL})++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Looser forms that need the labelers.
LOOSE = {
    "email": rf"{_FRESH}{_LOCAL}++ ?[(\[] ?at ?[)\]] ?{_LABEL}(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?{_LABEL})++",
    "phone": r"(?<![0-9.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9.-])",
    "name": r"(?<!\p{L})\p{Lu}\p{Ll}{1,19}\.?(?: \p{Lu}\p{Ll}{1,19}){1,2}(?!\p{L})",
}
#: What a text must hold for a pattern to be worth trying.
_NEEDS = {"email": "@", "phone": "+"}

#: Common first names in English, German, French and Spanish.
FIRST_NAMES = (
    "Alice Andrew Anna Antonio Barbara Carlos Carmen Charles Christine Claire Claudia Daniel David Elena Elizabeth "
    "Emily Emma Francisco George Hans Helen Isabel Jack James Jean Jennifer John Jonas Jose Juan Julia Karl Katharina "
    "Klaus Laura Linda Louis Lucas Luis Manuel Marie Maria Mark Martin Mary Michael Michel Miguel Nathalie Nicolas "
    "Patricia Paul Peter Philippe Pierre Richard Robert Sarah Sofia Sophie Stefan Susan Thomas Ursula William").split()
#: Last labels of common mail domains.
DOMAINS = "com org net edu gov info biz eu us uk de fr es at ch it nl be io co".split()
#: Forms of address that come before a name.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Don Doña".split()
#: Words that announce personal data of a kind, and words that announce other numbers and names.
ANNOUNCED = {
    "email": "e-?mail|mail|contact|write|kontakt|correo|courriel|contacter",
    "phone": "phone|call|tel|mobile|cell|fax|contact|telefon|anruf|appel|llam",
    "name": "name|dear|from|contact|signed|regards|sincerely|liebe[r]?|cher|chère|estimad[oa]|firmado",
}
OTHERWISE = "version|isbn|issn|order|invoice|serial|section|license|copyright|release|build|item|article|figure|table|page"

CONTEXT = 40
#: Pseudo-counts that start every labeler at four right votes out of five.
_PRIOR_RIGHT, _PRIOR_VOTES = 40.0, 50.0


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """True for digits whose last one is the right check digit."""
    def weigh(digit, place):
        value = digit.cast("int")
        return F.when(place % 2 == 0, value).otherwise(value * 2 - F.when(value > 4, 9).otherwise(0))

    weighed = F.transform(F.split(F.reverse(digits), ""), weigh)
    return F.aggregate(weighed, F.lit(0), lambda total, value: total + value) % 10 == 0


def is_valid(kind: Column, match: Column) -> Column:
    """Whether a match of a strict form also has possible numbers in it."""
    n = F.length(_digits(match))
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return (F.when(kind == "ip", match.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", F.when(n.between(12, 19), passes_luhn(_digits(match))).otherwise(False))
            .when(kind == "phone", n.between(9, 15)).otherwise(True))


def _located(documents: DataFrame) -> DataFrame:
    """``row, kind, strict, match, before, after, start, end`` of every match of every form."""
    text = F.col("text")
    forms = [(kind, True, pattern) for kind, pattern in STRICT.items()] + [
        (kind, False, pattern) for kind, pattern in LOOSE.items()]
    matches = {}
    for number, (kind, strict, pattern) in enumerate(forms):
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        if strict and kind in _NEEDS:
            found = F.when(F.contains(text, F.lit(_NEEDS[kind])), found)
        matches[f"form_{number}"] = found
    rows = documents.withColumns(matches)

    def spans(number, kind, strict, pattern):
        column = F.col(f"form_{number}")
        # The text between the matches gives their places; the piece after the last one has no match.
        pairs = F.arrays_zip(column, F.split(text, pattern, -1)).cast("array<struct<match:string,piece:string>>")
        return F.when(F.size(column) > 0, F.transform(pairs, lambda pair, n: F.struct(
            F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), n.alias("n"), pair["match"].alias("match"),
            F.length(pair["piece"]).alias("gap"), F.right(pair["piece"], F.lit(CONTEXT)).alias("before"),
            F.left(pair["piece"], F.lit(CONTEXT)).alias("after"))))

    every = F.filter(F.array(*[spans(number, *form) for number, form in enumerate(forms)]), lambda found: found.isNotNull())
    form = Window.partitionBy("row", "kind", "strict").orderBy("n")
    size = F.coalesce(F.length("match"), F.lit(0))
    end = F.sum(F.col("gap") + size).over(form)
    return (rows.select("row", F.explode(F.flatten(every)).alias("span")).select("row", "span.*").repartition("row")
            .dropDuplicates(["row", "kind", "strict", "n"])
            .select("row", "kind", "strict", "match", "before", F.lead("after").over(form).alias("after"),
                    (end - size).alias("start"), end.alias("end")).filter("match IS NOT NULL"))


def labeler_votes() -> dict[str, Column]:
    """Votes on a loose span: 1 personal, -1 not, 0 no opinion."""
    kind, match = F.col("kind"), F.col("match")

    def vote(yes, no=F.lit(False)):
        return F.when(yes, 1).when(no, -1).otherwise(0)

    first = F.regexp_extract(match, r"^\p{L}+", 0)
    last = F.lower(F.regexp_extract(match, "[A-Za-z0-9-]+$", 0))
    announced = F.lit(False)
    for name, words in ANNOUNCED.items():
        announced |= (kind == name) & F.col("before").rlike(rf"(?i)(?<!\p{{L}})(?:{words})")
    titled = first.isin(TITLES) | F.col("before").rlike(rf"(?<!\p{{L}})(?:{'|'.join(TITLES)})\.? $")
    shape = F.when(kind == "phone", vote(F.length(_digits(match)) == 10, F.length(_digits(match)) < 9)).when(
        kind == "name", vote(titled, F.split_part(match, F.lit(" "), F.lit(1)) == F.split_part(match, F.lit(" "), F.lit(2)))
    ).otherwise(vote(F.length(match) < 64, F.length(match) > 128))
    known = F.when(kind == "email", vote(last.isin(DOMAINS), ~last.isin(DOMAINS))).when(
        kind == "name", vote(first.isin(FIRST_NAMES) | titled, ~first.isin(FIRST_NAMES))).otherwise(
        vote(F.col("before").rlike(r"\+[0-9]{1,3} ?$")))
    return {
        "shape": shape,
        "known_words": known,
        "announced": vote(announced),
        "otherwise": vote(F.lit(False), F.concat("before", F.lit(" "), F.coalesce("after", F.lit(""))).rlike(
            rf"(?i)(?<!\p{{L}})(?:{OTHERWISE})(?!\p{{L}})")),
        "free_standing": vote(F.lit(False), F.col("before").rlike(r"[=#$%&*/_\\]$") | F.col("after").rlike(r"^[=#$%&*/_\\]")),
    }


def _logit(p: float) -> float:
    return math.log(p / (1 - p))


def estimate_reliability(patterns: list[tuple[str, tuple[int, ...], int]], rounds: int = 50) -> tuple[dict[str, float], list[float]]:
    """How common personal data is among each kind, and how often each labeler is right.

    ``patterns`` lists the kind, the votes and how many spans have them.  Labelers count as
    at least as good as chance, which settles which side is which.
    """
    labelers = len(patterns[0][1]) if patterns else 0
    common = {kind: 0.5 for kind, _, _ in patterns}
    right = [_PRIOR_RIGHT / _PRIOR_VOTES] * labelers
    for _ in range(rounds):
        weights = [_logit(p) for p in right]
        personal = [1 / (1 + math.exp(-_logit(common[kind]) - sum(v * w for v, w in zip(votes, weights))))
                    for kind, votes, _ in patterns]
        for kind in common:
            own = [(p, n) for p, (k, _, n) in zip(personal, patterns) if k == kind]
            common[kind] = (1 + sum(p * n for p, n in own)) / (2 + sum(n for _, n in own))
        for j in range(labelers):
            votes = [(p if v[j] > 0 else 1 - p, n) for p, (_, v, n) in zip(personal, patterns) if v[j]]
            share = (_PRIOR_RIGHT + sum(p * n for p, n in votes)) / (_PRIOR_VOTES + sum(n for _, n in votes))
            right[j] = min(max(share, 0.5), 0.99)
    return common, right


def _span_probability(spans: DataFrame, votes: list[str]) -> Column:
    """Trains the span classifier on what the labelers agree on; returns its probability for a span."""
    kinds = list(LOOSE)
    features = {name: F.col(name).cast("double") for name in votes}
    features |= {f"is_{kind}": (F.col("kind") == kind).cast("double") for kind in kinds}
    features |= {"size": F.least(F.length("match") / 8, F.lit(8)).cast("int").cast("double"),
                 "digits": F.round(4 * F.length(_digits(F.col("match"))) / F.length("match")).cast("double")}
    forms = spans.select("kind", *votes, *[c.alias(f"x_{name}") for name, c in features.items()]).groupBy(
        "kind", *votes, *[f"x_{name}" for name in features]).agg(F.count("*").alias("n")).checkpoint()
    # At most three votes to the power of the labelers for each kind, however many spans there are.
    patterns = [(row["kind"], tuple(row[name] for name in votes), row["total"])
                for row in forms.groupBy("kind", *votes).agg(F.sum("n").alias("total")).collect()]
    if not patterns:
        return F.lit(0.0)
    common, right = estimate_reliability(patterns)
    odds = F.lit(0.0)
    for kind, share in common.items():
        odds += F.when(F.col("kind") == kind, _logit(share)).otherwise(0.0)
    for name, share in zip(votes, right):
        odds += F.col(name) * _logit(share)
    personal = 1 / (1 + F.exp(-odds))
    total = sum(n for _, _, n in patterns)
    labelled = forms.withColumn("side", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), personal.alias("part")),
        F.struct(F.lit(0.0).alias("label"), (1 - personal).alias("part"))))).select(
        "*", "side.label", (F.col("side.part") * F.col("n") / total).alias("weight"))
    rows = VectorAssembler(inputCols=[f"x_{name}" for name in features], outputCol="features").transform(labelled)
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(
        rows.select("features", "label", "weight").coalesce(1))
    score = F.lit(float(model.intercept))
    for value, weight in zip(features.values(), model.coefficients):
        score += value * float(weight)
    return 1 / (1 + F.exp(-score))


def find_personal_data(documents: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Personal data in every document: ``doc_id, spans``.

    ``spans`` holds ``start`` and ``end`` (characters, end exclusive), ``kind`` and ``strict``,
    by start, then kind in the order of ``KINDS``.  Strict forms are always in it.  Spans of a
    looser form are added if the classifier gives them ``threshold`` or more and they overlap
    no strict one.  Null and empty texts have no spans.  Rows that repeat both id and text get
    the same result; rows without an id are searched like others.  Other columns are ignored.
    """
    shared_root(documents.sparkSession)
    documents = documents.select("doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))
    found = _located(documents).filter(~F.col("strict") | is_valid(F.col("kind"), F.col("match")))
    # Where strict spans that start no later end, and where the next one starts.
    order = Window.partitionBy("row")
    reached = F.max(F.when(F.col("strict"), F.col("end"))).over(order.orderBy("start"))
    following = F.min(F.when(F.col("strict"), F.col("start"))).over(order.orderBy(F.desc("start")))
    votes = labeler_votes()
    found = found.withColumn("taken", F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(
        following < F.col("end"), F.lit(False))).withColumns(
        {name: F.when(F.col("strict"), 0).otherwise(vote) for name, vote in votes.items()}).checkpoint()
    probability = _span_probability(found.filter("NOT strict"), list(votes))
    rank = F.array_position(F.array(*[F.lit(kind) for kind in KINDS]), F.col("kind"))
    spans = found.filter(F.col("strict") | (~F.col("taken") & (probability >= threshold))).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind", "strict"))).alias("spans"))
    listed = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                     s["kind"].alias("kind"), s["strict"].alias("strict")))
    return documents.select("doc_id", "row").join(spans, "row", "left").select(
        "doc_id", F.coalesce(listed, F.array().cast("array<struct<start:bigint,end:bigint,kind:string,strict:boolean>>")).alias("spans"))
