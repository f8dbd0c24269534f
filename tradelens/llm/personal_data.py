"""Personal data and secrets in texts, with DataFrame functions only.

Addresses and numbers of fixed form are found by patterns and checks. Secrets
(keys, tokens, passwords) have no fixed form: a pattern, a list of words and
the surrounding characters each vote on every candidate, or abstain.
Expectation maximisation estimates from all votes how reliable each voter is
and how likely each candidate is a secret. A logistic classifier learns these
likelihoods from the form and surroundings of candidates and decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.storage import spare_name
from tradelens.sources.tables import read_table

# Possessive repeats and the checks of the character before keep the time linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Words that name a secret right before it, and beginnings that providers give their keys.
SECRET_NAMES = ("password", "passwd", "pwd", "secret", "token", "key", "apikey", "credential", "credentials", "bearer")
KEY_BEGINNINGS = ("AKIA", "ASIA", "ghp_", "gho_", "glpat-", "xoxb-", "xoxp-", "sk-", "sk_", "AIza")
#: A name as a word of its own or the end of one, as in DB_PASSWORD or accessToken, but not the end of "monkey".
NAMED = rf"(?:(?i:{'|'.join(name for name in SECRET_NAMES if name != 'key')})|(?<![A-Za-z])(?i:key)|(?<=[a-z])Key|(?<=[A-Z])KEY)"
#: What is assigned to such a name, whatever its length: all between quotes, or up to white space or a closing mark.
#: The short checks come first, as they rule out nearly every place.
ASSIGNED = (rf"(?<=[=:\s\"'])(?<=[=:]\s{{0,3}}[\"']?)(?<={NAMED}[\"']?\s{{0,3}}[=:]\s{{0,3}}[\"']?)"
            r"(?:(?<=\")[^\"\n]++(?=\")|(?<=')[^'\n]++(?=')|[^\s\"'`,;<>(){}\[\]]*[^\s\"'`,;<>(){}\[\].:?=])")
#: Long runs with a digit, of capitals, or with a known beginning.
TOKEN = (r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{16})"
         rf"(?=[A-Za-z_-]*+[0-9]|[A-Z]{{16}}|{'|'.join(KEY_BEGINNINGS)})[A-Za-z0-9_-]++")
SECRET = f"{ASSIGNED}|{TOKEN}"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes(kind: str, match: Column) -> Column:
    """Whether a match of the kind's pattern is a real one."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(digits(match)).between(13, 19) & F.call_function("luhn_check", digits(match))
    if kind == "phone":
        return F.length(digits(match)).between(9, 15)
    return F.lit(True)


def pieces(text: Column, pattern: str) -> Column:
    """The text as pairs of what stands before a match, and the match; the last match is null."""
    return F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                      lambda before, match: F.struct(before.alias("before"), match.alias("match")))


def spans(cut: Column, accepted) -> Column:
    """Start and end (exclusive, in characters) of the accepted matches of a cut text."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), end.alias("end")))
        kept = F.when(piece["match"].isNotNull() & accepted(piece), F.concat(done["found"], found)).otherwise(done["found"])
        return F.struct(end.alias("at"), kept.alias("found"))

    return F.aggregate(cut, F.struct(F.lit(0).alias("at"), empty.alias("found")), add, lambda done: done["found"])


def features(piece: Column) -> dict[str, Column]:
    """What the classifier knows of a candidate."""
    match, before = piece["match"], F.lower(F.right(piece["before"], F.lit(16)))
    return {
        "digits_only": match.rlike("^[0-9_-]+$"), "capitals": match.rlike("^[A-Z0-9]*[A-Z][A-Z0-9]*$"),
        "hexadecimal": match.rlike("^[0-9a-f]*[a-f][0-9a-f]*$"), "long": F.length(match) >= 32,
        "known_beginning": match.rlike(f"^({'|'.join(KEY_BEGINNINGS)})"), "assigned": before.rlike("[=:]\\s*[\"']?$"),
        "named": before.rlike(f"({'|'.join(SECRET_NAMES)})\\W*$"),
    }


def votes(of: dict[str, Column]) -> dict[str, Column]:
    """Three voters' opinions: 1 a secret, 0 none, null no opinion.

    A key with a known beginning needs no assignment, so the context then says nothing against it.
    """
    return {
        "pattern": F.when(of["digits_only"], 0).when(of["hexadecimal"] | of["capitals"] | of["known_beginning"], 1),
        "word_list": F.when(of["named"] | of["known_beginning"], 1).when(of["digits_only"], 0),
        "context": F.when(of["assigned"], 1).when(~of["known_beginning"], 0),
    }


def estimate_labels(counted: list[tuple[tuple[int | None, ...], int]], rounds: int = 50) -> dict[tuple, float]:
    """Likelihood of a secret for each pattern of votes, by expectation maximisation.

    Voters are taken as independent given the truth. Each starts as right in
    four of five cases; abstaining says nothing.
    """
    voters = range(len(counted[0][0]))
    share, right = 0.5, {(v, truth): 0.8 for v in voters for truth in (0, 1)}
    likely: dict[tuple, float] = {}
    for _ in range(rounds):
        for pattern, _count in counted:
            weight = [1 - share, share]
            for truth in (0, 1):
                for v in voters:
                    if pattern[v] is not None:
                        weight[truth] *= right[v, truth] if pattern[v] == truth else 1 - right[v, truth]
            likely[pattern] = weight[1] / sum(weight)
        total = sum(count for _, count in counted)
        share = (sum(count * likely[p] for p, count in counted) + 1) / (total + 2)
        for v in voters:
            for truth in (0, 1):
                given = [(p[v] == truth, n * (likely[p] if truth else 1 - likely[p])) for p, n in counted if p[v] is not None]
                right[v, truth] = (sum(n for agrees, n in given if agrees) + 4) / (sum(n for _, n in given) + 5)
    return likely


def fit_classifier(rows: list[tuple[tuple[float, ...], float, float]], steps: int = 500, rate: float = 1.0) -> list[float]:
    """Logistic weights (the last is the constant) for rows of features, likelihood and count."""
    weights, total = [0.0] * (len(rows[0][0]) + 1), sum(count for *_, count in rows)
    for _ in range(steps):
        slope = [1e-3 * w for w in weights]
        for known, likely, count in rows:
            known = (*known, 1.0)
            error = 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, known)))) - likely
            slope = [s + count / total * error * x for s, x in zip(slope, known)]
        weights = [w - rate * s for w, s in zip(weights, slope)]
    return weights


def learn_secrets(documents: DataFrame) -> list[float] | None:
    """Classifier weights from the candidates of all texts, or None without candidates.

    Only counts of equal votes and features reach the driver: seven features
    of two values bound their number, whatever the corpus.
    """
    piece = F.col("piece")
    known = features(piece)
    found = (documents.select(F.explode(pieces(F.col("text"), SECRET)).alias("piece")).where("piece.match is not null")
             .select(F.struct(*(v.cast("int").alias(k) for k, v in votes(known).items())).alias("votes"),
                     F.struct(*(x.cast("double").alias(k) for k, x in known.items())).alias("known"))
             .groupBy("votes", "known").count().collect())
    if not found:
        return None
    likely = estimate_labels([(tuple(row["votes"]), row["count"]) for row in found])
    # By the logarithm, a few keys still count among millions of plain numbers.
    return fit_classifier([(tuple(row["known"]), likely[tuple(row["votes"])], math.log1p(row["count"])) for row in found])


def is_secret(weights: list[float] | None):
    """The classifier as a condition on a candidate."""
    def decide(piece: Column) -> Column:
        if weights is None:
            return F.lit(False)
        score = F.lit(weights[-1])
        for weight, known in zip(weights, features(piece).values()):
            score = score + F.lit(weight) * known.cast("double")
        return score > 0

    return decide


def deciders(documents: DataFrame) -> dict[str, tuple[str, object]]:
    """Pattern and condition of every kind of span, secrets last."""
    fixed = {kind: (pattern, lambda piece, kind=kind: passes(kind, piece["match"])) for kind, pattern in PATTERNS.items()}
    return fixed | {"secret": (SECRET, is_secret(learn_secrets(documents)))}


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add a column per kind (email, ip, card, phone, secret) with its spans in ``text``.

    Spans have start and end (exclusive) in characters and never overlap
    within a kind. Null and empty texts have none. Input columns of these
    names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = deciders(documents)
    documents = documents.drop(*kinds)
    names = {kind: spare_name(documents, f"_{kind}") for kind in kinds}
    cut = documents.withColumns({names[kind]: pieces(text, pattern) for kind, (pattern, _) in kinds.items()})
    return cut.withColumns({kind: spans(F.col(names[kind]), accepted) for kind, (_, accepted) in kinds.items()}).drop(
        *names.values())


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace every span in ``text`` by its kind in angle brackets, such as ``<email>``; null stays null."""
    name = spare_name(documents, "_cut")
    for kind, (pattern, accepted) in deciders(documents).items():
        cut = documents.withColumn(name, pieces(F.col("text"), pattern))
        masked = F.transform(name, lambda piece: F.concat(piece["before"], F.when(
            piece["match"].isNull(), "").when(accepted(piece), f"<{kind}>").otherwise(piece["match"])))
        documents = cut.withColumn("text", F.array_join(masked, "")).drop(name)
    return documents


def written(kinds: Iterable[str]) -> Column:
    """All spans of the kinds as kind:start:end, joined by commas."""
    def of(kind: str) -> Column:
        return F.transform(kind, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))

    return F.array_join(F.concat(*map(of, kinds)), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and place personal data and secrets in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
                        F.sha2(written(PATTERNS), 256).alias("base_sha256"),
                        written([*PATTERNS, "secret"]).alias("spans"), F.size("secret").cast("long").alias("n_secret"))
