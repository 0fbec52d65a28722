"""Credentials left in texts, told from look-alikes by a random forest.

Long words with digits, documented forms of issued credentials, values assigned to a credential's name and
passwords in URLs are candidates.  Issued forms, URL passwords and values of passwords count as found.  Each other one is described by its length, how often its characters change
class, how much of it common words of the corpus cover, the path it was found under and the words next to it.
The forest learns these signs from labelled findings, then runs as a column expression, so that a scan is
one pass without a shuffle.

Teams with reviewed findings pass them as ``labelled``.  Without them, ``certain_findings`` labels
those candidates whose nature their form proves, and plain identifiers made from the corpus' own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalcast.llm.matches import bound, found_in, replaced
from signalcast.llm.trees import Node, fit_forest, forest_column

WORD = r"(?<![\p{L}\d+/_-])(?=[A-Za-z+/_-]*+\d)[A-Za-z\d+/_-]{12,}+={0,2}"
KEY_ID = r"(?<![\p{L}\d+/_-])(?:AKIA|ASIA)[A-Z2-7]{16}(?![\w+/-])"
TOKEN = r"(?<![\p{L}\d+/_-])(?:gh[pousr]_\w{36,}+|glpat-[\w-]{20,}+|xox[abprs]-[\w-]{10,}+|sk_live_\w{16,}+|AIza[\w-]{35}(?![\w-])|eyJ[\w-]{10,}+)"
URL_PASSWORD = r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s/@\"'<>]++(?=@)"
NAME = r"(?i:key|token|secret|passw(?:or)?d|passphrase|pwd|credentials?|auth|bearer)[\w-]{0,20}[\"']?\s{0,3}[:=]\s{0,3}"
END = r"(?![)\]}.]*+(?:[\s\"',;<>]|$))"  # brackets and stops after a value do not belong to it
ASSIGNED = (
    rf"(?<=\")(?<=[:=]\s{{0,3}}\")(?<={NAME}\")(?:[^\"\\\r\n]|\\.)++(?=\")"
    rf"|(?<=')(?<=[:=]\s{{0,3}}')(?<={NAME}')(?:[^'\\\r\n]|\\.)++(?=')"
    rf"|(?<=[:=\s])(?<=[:=]\s{{0,3}})(?<={NAME})(?!(?i:bearer|basic|token)\s)(?:{END}(?:[^\s\"'<>,;&]|&(?!\w+=)))++"
)
CANDIDATE = "|".join([URL_PASSWORD, ASSIGNED, KEY_ID, TOKEN, WORD])
PASSWORD_BEFORE = r"(?i)(?:passw(?:or)?d|passphrase|pwd|secret)[\w-]*[\"']?\s*[:=]\s*[\"']?$"
#: Values that are code, templates or plain words.
CODE = r"(?i)^(?:[$%<{*].*|.*[(\[{].*|none|null|true|false|str(?:ing)?|\.{2,}.*)$"
WORDS = r"^[A-Za-z]+(?:[ _.-]+[A-Za-z]+)*$"
NAMED_BEFORE = r"(?i)(?:key|token|secret|passw(?:or)?d|pwd|credentials?|auth|bearer)[\w-]*[\"']?\s*(?:[:=]|\s)\s*[\"']?$"
#: Forms that issuers of credentials document: cloud access keys, code hosts, chat and payment services, signed tokens.
ISSUED = r"^(?:(?:AKIA|ASIA)[A-Z2-7]{16}|gh[pousr]_\w{36,}|glpat-[\w-]{20,}|xox[abprs]-[\w-]{10,}|sk_live_\w{16,}|AIza[\w-]{35}|eyJ[\w-]{10,})$"
#: Words that mark examples instead of live values.
PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|changeme|your[_-]"
TEST_PATH = r"(?i)(?:^|[/_.-])(?:tests?|examples?|fixtures?|mocks?|docs?|samples?)(?:[/_.-]|$)"
SIGNS = [
    "length", "class_changes", "digit_share", "upper_share", "vowel_changes",
    "dictionary", "test_path", "named_before", "placeholder_near", "quoted",
]


def is_certain(found: Column) -> Column:
    """Whether a candidate (value, before, after) needs no judgement: issued forms, passwords in URLs or assigned ones."""
    value, before = found["value"], found["before"]
    quoted = before.rlike("[\"']$")
    password = before.rlike(PASSWORD_BEFORE) & (quoted | value.rlike("[0-9]") & ~value.rlike(CODE)) & ~value.rlike(r"^[$%<{*]|\s")
    in_url = before.rlike(r"://[^\s:/@]*:$") & found["after"].startswith("@") & ~value.rlike("^[$%<{*]")
    return (value.rlike(ISSUED) | password | in_url) & ~F.concat(before, value).rlike(PLACEHOLDER)


def common_words(df: DataFrame, text: str, most: int = 200) -> list[str]:
    """The ``most`` most frequent words of 3 to 8 plain letters in all texts, ties in order of spelling."""
    words = F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"(?<!\p{L})[a-z]{3,8}(?!\p{L})"), F.lit(0)))
    counted = df.select(words.alias("word")).groupBy("word").count()
    return [r[0] for r in counted.orderBy(F.desc("count"), "word").limit(most).collect()]


def signs(found: Column, path: Column, dictionary: list[str]) -> dict[str, Column]:
    """What the forest sees of one candidate (value, before, after)."""
    value = found["value"]
    n = F.length(value).cast("double")
    known = "|".join(sorted(dictionary, key=len, reverse=True)) or "$^"

    def left(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, pattern, "")) / n

    def runs(pattern: str) -> Column:
        return F.size(F.regexp_extract_all(value, F.lit(pattern), F.lit(0))) / n

    near = F.concat(found["before"], value, found["after"])
    return {
        "length": n,
        "class_changes": runs("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "digit_share": 1 - left("[0-9]"),
        "upper_share": 1 - left("[A-Z]"),
        "vowel_changes": runs("(?i)[aeiou]+|[^aeiou]+"),
        "dictionary": 1 - left(f"(?i)(?:{known})"),
        "test_path": F.coalesce(path.rlike(TEST_PATH), F.lit(False)).cast("double"),
        "named_before": (found["before"].rlike(NAMED_BEFORE) & ~value.rlike(WORDS) & ~value.rlike(CODE)).cast("double"),
        "placeholder_near": near.rlike(PLACEHOLDER).cast("double"),
        "quoted": found["before"].rlike("[\"']$").cast("double"),
    }


def certain_findings(df: DataFrame, text: str, path: str) -> DataFrame:
    """Findings (``found``, ``path``, ``label``) whose form leaves no doubt, and plain identifiers.

    1: documented forms of issued credentials, and values assigned to a credential's name.  0: numbers
    alone, plain words, code, values beside a placeholder's name, and identifiers such as ``order_total_2024`` put
    together from three neighbouring words of each text.
    """
    found = df.select(F.explode(found_in(F.col(text), CANDIDATE)).alias("found"), F.col(path).alias("path"))
    value, before = F.col("found.value"), F.col("found.before")
    label = (
        F.when(is_certain(F.col("found")), 1)
        .when(F.concat(before, value).rlike(PLACEHOLDER) | value.rlike("^[0-9]+$") | value.rlike(WORDS) | value.rlike(CODE), 0)
        .when(before.rlike(NAMED_BEFORE) & value.rlike(f"^(?:{WORD})$"), 1)
    )
    # Each text gives one such identifier, from a place that its hash picks.
    place = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - 400, F.lit(1))) + 1
    words = F.regexp_extract_all(F.substr(F.col(text), place, F.lit(400)), F.lit("[A-Za-z]{2,12}"), F.lit(0))
    number = F.pmod(F.xxhash64(text), F.lit(3000)).cast("string")
    # Deliberately harmless look-alikes: separators, numbers and the words around them vary with the text.
    joiner = F.element_at(F.array(*map(F.lit, ("_", "-", "/", ""))), (F.pmod(F.crc32(text), F.lit(4)) + 1).cast("int"))
    plain = df.select(words.alias("w"), number.alias("n"), joiner.alias("j"), F.col(path).alias("path")).where(F.size("w") >= 5)
    made = F.concat_ws("", F.col("w")[1], F.col("j"), F.col("w")[2], F.col("j"), F.col("w")[3], F.col("j"), F.col("n"))
    sides = F.struct(made.alias("value"), F.concat(F.col("w")[0], F.lit(" ")).alias("before"), F.concat(F.lit(" "), F.col("w")[4]).alias("after"))
    identifiers = plain.select(sides.alias("found"), "path", F.lit(0).alias("label"))
    return found.select("found", "path", label.alias("label")).where("label is not null").unionByName(identifiers)


class SecretScanner:
    """A fitted forest with its dictionary.  ``chance`` scores one candidate."""

    def __init__(self, trees: list[Node], dictionary: list[str], threshold: float = 0.5):
        self.trees, self.dictionary, self.threshold = trees, dictionary, threshold

    def chance(self, found: Column, path: Column) -> Column:
        described = F.struct(*(c.alias(n) for n, c in signs(found, path, self.dictionary).items()))
        judged = bound(described, lambda d: forest_column(self.trees, [d[n] for n in SIGNS]))
        return F.when(is_certain(found), 1.0).otherwise(judged)

    def _judged(self, text: str, path: str) -> Column:
        return F.transform(
            found_in(F.col(text), CANDIDATE), lambda f: F.struct(f["value"].alias("value"), self.chance(f, F.col(path)).alias("chance"))
        )

    def findings(self, df: DataFrame, row_id: str, text: str, path: str) -> DataFrame:
        """One row per credential: the row's id, its place among the text's candidates, its digest and chance.

        The value itself is not repeated: ``value_sha256`` tells whether two findings are the same.
        Null and empty texts have none; other columns are dropped.
        """
        judged = df.select(F.col(row_id), F.posexplode(self._judged(text, path)).alias("position", "judged"))
        return judged.where(F.col("judged.chance") >= self.threshold).select(
            row_id, "position", F.length("judged.value").alias("length"),
            F.sha2("judged.value", 256).alias("value_sha256"), F.col("judged.chance").alias("chance"),
        )

    def mask(self, df: DataFrame, text: str, path: str, mark: str = "[SECRET]") -> DataFrame:
        """``df`` with every credential in ``text`` replaced by ``mark``; nothing else changes."""
        judged = F.transform(
            F.col("__judged"), lambda j: F.when(j["chance"] >= self.threshold, F.lit(mark)).otherwise(j["value"])
        )
        marked = df.withColumn("__judged", self._judged(text, path))
        return marked.withColumn(text, replaced(F.col(text), CANDIDATE, judged)).drop("__judged")


def fit_scanner(
    df: DataFrame, text: str, path: str, labelled: DataFrame | None = None, most_rows: int = 20_000
) -> SecretScanner:
    """Fits the forest on about ``most_rows`` labelled findings of each label, or on all if fewer.

    ``labelled`` has ``found`` (value, before, after), ``path`` and ``label``.  If it lacks one of the two
    labels, documented forms and credential names decide instead of trees.
    """
    dictionary = common_words(df, text)
    known = labelled if labelled is not None else certain_findings(df, text, path)
    known = known.where(F.col("found.value") != "").withColumn("__draw", F.pmod(F.xxhash64("found"), F.lit(1 << 30)))
    counts = {r[0]: r[1] for r in known.groupBy("label").count().collect()}
    if not counts.get(0) or not counts.get(1):
        certain = Node(feature=SIGNS.index("named_before"), bound=0.5, yes=Node(0.0), no=Node(1.0))
        return SecretScanner([certain], dictionary)
    part = F.when(F.col("label") == 1, most_rows / counts[1]).otherwise(most_rows / counts[0])
    drawn = known.where(F.col("__draw") < part * (1 << 30))
    described = drawn.select(F.col("label").cast("double"), *(
        c.alias(n) for n, c in signs(F.col("found"), F.col("path"), dictionary).items()
    )).cache()
    trees = fit_forest(described, SIGNS, "label", trees=20, depth=5)
    described.unpersist()
    return SecretScanner(trees, dictionary)
