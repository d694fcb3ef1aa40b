"""Secret scan: known forms, and strings that pass a battery of randomness tests.

Passwords, access keys and hex strings are found by their form.  Every other long
token is tested for being random text of the encoding its characters suggest:
even use of the alphabet, runs above and below its middle, correlation of neighbours,
and whether it reads like words: case changes seldom, vowels and consonants take turns.  Tokens that the tests don't tell from random text are reported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shelfwise.llm.tables import stored
from shelfwise.session import source_table

MARK = "\x01"
# Kinds of secrets: the text before the secret's own characters, and those characters.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 6),
    "access": ("", r"AKIA[A-Z0-9]{16,}", 20),
    "hex": ("", r"[0-9a-f]{24,}", 24),
}
# Long tokens, read in each way that an encoding allows: '/' and '+' or '-' and '_' are the
# token's own characters or part it from a path or a name.  '=' is only padding at its end.
TOKENS = [rf"[A-Za-z0-9{own}]{{16,}}+(?:={{1,6}}+(?![A-Za-z0-9+/_=-]))?" for own in ("+/", "_-", "")]
SHORTEST = 20     # characters of a tested token, with its padding; shorter ones are found by their form only
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
VOWELS = "aeiouAEIOU"
CONSONANT, VOWEL = "[b-df-hj-np-tv-zB-DF-HJ-NP-TV-Z]", f"[{VOWELS}]"
TAKING_TURNS = f"{VOWEL}(?={CONSONANT})|{CONSONANT}(?={VOWEL})"
CLASS_CHANGE = "[A-Z](?=[^A-Z])|[a-z](?=[^a-z])|[0-9](?=[^0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
# Encodings by name with their alphabets; a token has the first that holds all its characters.
ENCODINGS = {
    "hex": DIGITS + LOWER[:6], "HEX": DIGITS + UPPER[:6], "base32": UPPER + "234567", "base62": UPPER + LOWER + DIGITS,
    "base64": UPPER + LOWER + DIGITS + "+/", "base64url": UPPER + LOWER + DIGITS + "-_",
}
STEPS = 10        # steps of a p-value's score for each power of ten
LOWEST = 300      # scores from here on (p-values under 1e-30) count alike
PIECES = 300      # pieces of a text whose places are counted at once; three make a match
SPANS = "array<struct<start:int,end:int,value:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def matches(text: Column, before: str, value: str) -> Column:
    """Leftmost non-overlapping matches: array of ``start``, ``end`` and ``value``.

    Marks are put around both parts of each match; the lengths of the pieces
    between the marks give the places in the text.  Pieces are counted in blocks, so that
    the time for a text grows with its length.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("n"), F.lit(0).alias("before"), F.array().cast(SPANS).alias("found"))

    def step(s: Column, piece: Column) -> Column:
        end = s["at"] + F.char_length(piece)
        match = F.struct((s["at"] - s["before"]).alias("start"), end.alias("end"), piece.alias("value"))
        return F.struct(end.alias("at"), (s["n"] + 1).alias("n"), F.char_length(piece).alias("before"),
                        F.when(s["n"] % 3 == 2, F.concat(s["found"], F.array(match))).otherwise(s["found"]).alias("found"))

    def block(pieces: Column) -> Callable[[Column], Column]:
        return lambda i: F.aggregate(F.slice(pieces, i * PIECES + 1, PIECES), start, step)

    def add(s: Column, b: Column) -> Column:
        moved = F.transform(b["found"], lambda m: F.struct((m["start"] + s["at"]).alias("start"), (m["end"] + s["at"]).alias("end"), m["value"].alias("value")))
        return F.struct((s["at"] + b["at"]).alias("at"), F.concat(s["found"], moved).alias("found"))

    def places(pieces: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / PIECES).cast("int")), block(pieces))
        return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found")), add, lambda s: s["found"])

    marked = F.regexp_replace(text, F.lit(f"({before})({value})"), F.lit(f"{MARK}$1{MARK}$2{MARK}"))
    return let(F.split(marked, MARK), lambda pieces: F.when(F.size(pieces) > 1, places(pieces)).otherwise(F.array().cast(SPANS)))


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (which is 0 or more)."""
    t = 1 / (1 + 0.2316419 * z)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return F.exp(-z * z / 2) * 0.3989422804 * series


def encoding_facts(alphabet: str) -> Column:
    """What the tests need to know about an alphabet, as a constant.

    ``turns`` is the chance that two random characters are of different classes (upper
    case, lower case, digits, others), ``sounds`` that they are a vowel and a consonant.
    """
    n = len(alphabet)
    classes = [sum(c in of for c in alphabet) / n for of in (DIGITS, LOWER, UPPER)]
    vowels = sum(c in VOWELS for c in alphabet) / n
    consonants = classes[1] + classes[2] - vowels
    return F.struct(F.lit(alphabet).alias("alphabet"), F.array(*map(F.lit, alphabet)).alias("letters"), F.lit(float(n)).alias("k"),
                    F.lit(1 - sum(x * x for x in (*classes, 1 - sum(classes)))).alias("turns"), F.lit(2 * vowels * consonants).alias("sounds"))


def randomness(value: Column, n: Column, facts: Column) -> Column:
    """Smallest p-value of the four tests, times four: small if ``value`` isn't random text."""
    k = facts["k"]
    squares = F.aggregate(facts["letters"], F.lit(0.0), lambda s, c: s + F.pow(n - F.char_length(F.replace(value, c, F.lit(""))), F.lit(2)))
    df = k - 1
    # The cube root of chi-squared is nearly normal.
    chi = (F.pow((squares * k / n - n) / df, F.lit(1 / 3)) - (1 - 2 / (9 * df))) / F.sqrt(2 / (9 * df))
    start = F.struct(F.lit(-1.0).alias("last"), F.lit(0.0).alias("runs"), F.lit(0.0).alias("sum"))
    middle = (k - 1) / 2

    def step(s: Column, c: Column) -> Column:
        first = s["last"] == -1.0
        return let(F.instr(facts["alphabet"], c) - 1 - middle, lambda x: F.struct(
            x.alias("last"), (s["runs"] + F.when(first | ((s["last"] > 0) != (x > 0)), 1.0).otherwise(0.0)).alias("runs"),
            (s["sum"] + F.when(first, 0.0).otherwise(s["last"] * x)).alias("sum")))

    # Ordinary names change their class of character seldom, and vowels and consonants take turns.
    def excess(pattern: str, chance: Column) -> Column:
        return (F.regexp_count(value, F.lit(pattern)) - (n - 1) * chance) / F.sqrt((n - 1) * chance * (1 - chance) + 0.01)

    like_words = (excess(TAKING_TURNS, facts["sounds"]) - excess(CLASS_CHANGE, facts["turns"])) / 2 ** 0.5

    def tails(z: Column) -> Column:
        return F.least(F.lit(1.0), 4 * F.array_min(F.transform(z, lambda x: F.when(x["z"] > 0, x["sides"] * upper_tail(x["z"])).otherwise(0.5))))

    def tested(walk: Column) -> Column:
        runs = F.abs(walk["runs"] - (n + 1) / 2) / F.sqrt((n - 1) / 4)
        serial = F.abs(walk["sum"]) / (F.sqrt(n - 1) * (k * k - 1) / 12)
        return let(F.array(*(F.struct(z.alias("z"), F.lit(sides).alias("sides")) for z, sides in (
            (chi, 1.0), (runs, 2.0), (serial, 2.0), (like_words, 1.0)))), tails)

    return let(F.aggregate(F.split(value, ""), start, step), tested)


def tested_tokens(text: Column) -> Column:
    """Long tokens with their encoding, length class and score (-log10 of the p-value, in steps)."""
    facts = F.create_map(*(x for name, a in ENCODINGS.items() for x in (F.lit(name), encoding_facts(a))))

    def score(value: Column, encoding: Column) -> Column:
        p = let(F.char_length(value), lambda n: let(F.element_at(facts, encoding), lambda f: randomness(value, n, f)))
        mixed = (encoding != "none") & value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (F.char_length(value) >= 16)
        return F.when(mixed, F.least(F.floor(-F.log10(F.greatest(p, F.lit(1e-40))) * STEPS), F.lit(LOWEST)).cast("int"))

    def test(token: Column) -> Column:
        def with_value(value: Column) -> Column:
            encoding = F.coalesce(*(F.when(F.translate(value, a, "") == "", F.lit(name)) for name, a in ENCODINGS.items()), F.lit("none"))
            return let(encoding, lambda e: F.struct(
                token["start"].alias("start"), token["end"].alias("end"), e.alias("encoding"),
                F.floor(F.log2(F.char_length(value))).cast("int").alias("length_class"), score(value, e).alias("score")))

        return let(F.rtrim(token["value"], F.lit("=")), with_value)

    found = F.filter(F.concat(*(matches(text, "", t) for t in TOKENS)), lambda t: F.char_length(t["value"]) >= SHORTEST)
    long = let(F.sort_array(found), lambda f: F.filter(f, lambda t, i: (i == 0) | (t != F.get(f, i - 1))))
    return F.filter(F.transform(long, test), lambda t: t["score"].isNotNull())


def joined(spans: Column) -> Column:
    """The spans in order, those that overlap made one."""
    def step(done: Column, s: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"), s["kind"].alias("kind"))
        return F.when(s["start"] < last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
                      ).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(F.sort_array(spans), F.array().cast("array<struct<start:int,end:int,kind:int>>"), step)


def rejected_scores(tokens: DataFrame, rate: float) -> dict[str, int]:
    """Lowest score at which a token counts as not random, by encoding and length class.

    Within each class the share of random tokens among the rejected ones is held
    at ``rate`` (Benjamini-Hochberg, on p-values in steps).  The table has one row
    a class, whatever the number of tokens.
    """
    group = W.partitionBy("encoding", "length_class")
    counted = (tokens.groupBy("encoding", "length_class", "score").count()
               .withColumn("so_far", F.sum("count").over(group.orderBy(F.desc("score"))))
               .withColumn("all", F.sum("count").over(group)))
    # All p-values with a score are at most 10 ** (-score / STEPS).
    passed = counted.where(F.pow(F.lit(10.0), -F.col("score") / STEPS) <= rate * F.col("so_far") / F.col("all"))
    rows = passed.groupBy("encoding", "length_class").agg(F.min("score").alias("score")).collect()
    return {f"{r['encoding']}:{r['length_class']}": r["score"] for r in rows}


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: float = 0.05) -> DataFrame:
    """Find secrets in every text: ``doc_id`` and ``spans``.

    ``spans`` is an array of ``start``, ``end`` (in characters, end exclusive),
    ``kind`` (its place in ``assign, access, hex, random``) and is sorted so.
    Random tokens that touch a secret of a known form are not listed again; those
    that overlap, being parts of one string, are listed as one.  Null
    counts as the empty text; each input row gives one row.
    """
    text = F.coalesce(F.replace(F.col(text_col), F.lit(MARK), F.lit("\x02")), F.lit(""))

    def form(number: int, before: str, value: str, least: int) -> Column:
        long = F.filter(matches(F.col("text"), before, value), lambda m: F.char_length(m["value"]) >= least)
        return F.transform(long, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(number).alias("kind")))

    found = stored(docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
        "doc_id", F.concat(*(form(i, *f) for i, f in enumerate(FORMS.values()))).alias("known"),
        tested_tokens(F.col("text")).alias("tokens")), "secret-candidates")
    limits = rejected_scores(found.select(F.explode("tokens").alias("t")).select("t.*"), rate)
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if limits else F.lit(None).cast("map<string,int>")

    def kept(t: Column) -> Column:
        bound = F.coalesce(F.try_element_at(limit, F.concat_ws(":", t["encoding"], t["length_class"])), F.lit(LOWEST + 1))
        return (t["score"] < bound) & ~F.exists("known", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))

    random = joined(F.transform(F.filter("tokens", kept), lambda t: F.struct(
        t["start"].alias("start"), t["end"].alias("end"), F.lit(len(FORMS)).alias("kind"))))
    order = F.transform(F.concat("known", random), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select("doc_id", F.sort_array(order).alias("spans"))


def written(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, [*FORMS, "random"]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def secrets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts by form, digest of those, and all spans."""
    found = find_secrets(source_table(spark, source_dir, "documents").select("doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = {i})) as bigint)").alias(f"n_{name}") for i, name in enumerate(FORMS)]
    known = F.filter("spans", lambda s: s["kind"] < len(FORMS))
    return found.select("doc_id", *counts, F.sha2(written(known), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
