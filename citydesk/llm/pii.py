"""Personal data in texts: fixed patterns, and identifiers found by the words before them.

E-mail and IP addresses, card and phone numbers are matched by pattern.  They seed a bootstrap:
the one, two and three words before a known identifier are lexical patterns; patterns and the
tokens they precede form a graph.  In each round, patterns of which most uses in the whole corpus
introduce trusted tokens become trusted, and so do the tokens that they precede, which can make
further patterns trusted.  In the end they mark tokens that no fixed pattern knows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.llm.text import whole_text
from citydesk.session import work_root

#: Where a run of the class may start a match: at its beginning, or where the last match ended.
_START = r"(?:\G|(?<![%s]))"
EMAIL = _START % "A-Za-z0-9._%+-" + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = _START % "0-9" + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Tokens with a digit or an at sign, and those that follow them directly.
TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:[ ][^\s0-9@]*+[0-9@]\S*+)*+"

#: Patterns that are sent to every task, at most.
SENT = 1 << 20

KINDS = ("email", "ip", "card", "phone")
FOUND = "id"

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


#: Matches are gathered in groups within groups of these sizes, since an array is copied whenever
#: it grows or is cut.
GROUPS = (8192, 128)
#: Where a match lies: from start to end in code points, from first to last in bytes.
PLACE = ("start", "end", "first", "last")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _gathered(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go through an array with a state; ``step(state, item)`` gives the next state and an array
    of what to add to the result, whose type is ``kind``."""

    def within(done: Column, item: Column) -> Column:
        state, found = step(done["state"], item)
        return F.struct(state.alias("state"), F.when(F.size(found) > 0, F.concat(done["found"], found)).otherwise(done["found"]).alias("found"))

    def through(items: Column, state: Column, sizes: tuple[int, ...]) -> Column:
        if not sizes:
            return F.aggregate(items, F.struct(state.alias("state"), F.array().cast(kind).alias("found")), within)
        size, *rest = sizes
        groups = F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / size).cast("int")), lambda i: F.slice(items, i * size + 1, size))
        grown = lambda done: lambda part: F.struct(part["state"].alias("state"), F.concat(done["found"], F.array(part["found"])).alias("found"))
        across = lambda done, group: _once(through(group, done["state"], rest), grown(done))
        begin = F.struct(state.alias("state"), F.array().cast(f"array<{kind}>").alias("found"))
        return _once(F.aggregate(groups, begin, across), lambda all: F.struct(all["state"].alias("state"), F.flatten(all["found"]).alias("found")))

    return _once(items, lambda items: through(items, state, GROUPS)["found"])


def _matches(pattern: str, may: Column) -> Column:
    """The pattern's matches in column ``t``: start and end in code points, first and last in
    bytes, the text, and what stands between it and the match before.

    A mark on either side of each match lets one split give matches and what lies between
    them, in turn; their running lengths are the places.
    """
    marked = F.regexp_replace(F.translate("t", "\0", "\1"), F.lit(pattern), F.lit("\0$0\0"))
    kind = "array<struct<start:int,end:int,first:int,last:int,text:string,before:string>>"
    begin = F.struct(F.lit(0).alias("at"), F.lit(0).alias("byte"), F.lit(False).alias("matched"), F.lit("").alias("before"))

    def step(done: Column, part: Column) -> tuple[Column, Column]:
        end, last = done["at"] + F.char_length(part), done["byte"] + F.octet_length(part)
        span = F.struct(
            done["at"].alias("start"), end.alias("end"), done["byte"].alias("first"), last.alias("last"), part.alias("text"), done["before"].alias("before")
        )
        state = F.struct(end.alias("at"), last.alias("byte"), (~done["matched"]).alias("matched"), part.alias("before"))
        return state, F.when(done["matched"], F.array(span)).otherwise(F.array().cast(kind))

    return F.when(may, _gathered(F.split(marked, "\0", -1), begin, step, kind)).otherwise(F.array().cast(kind))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """Digits from the right, every second one doubled (less 9 above 9), add up to a ten."""
    digits = F.reverse(_digits(text))
    doubled = F.translate(digits, "0123456789", "0246813579")
    places = F.sequence(F.lit(1), F.char_length(digits))
    value = lambda i: F.when(i % 2 == 0, F.substring(doubled, i, F.lit(1))).otherwise(F.substring(digits, i, F.lit(1))).cast("int")
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _base(kind: str) -> Column:
    """Column ``t``'s valid matches of one kind."""
    between = lambda text, low, high: F.char_length(_digits(text)).between(low, high)
    if kind == "email":
        return _matches(EMAIL, F.contains("t", F.lit("@")))
    if kind == "ip":
        whole = r"^" + r"\.".join([_BYTE] * 4) + "$"
        return F.filter(_matches(IP, F.col("t").rlike(r"[0-9]\.[0-9]")), lambda m: m["text"].rlike(whole))
    if kind == "card":
        may = F.col("t").rlike(r"[0-9](?:[ -]?[0-9]){12}")
        return F.filter(_matches(CARD, may), lambda m: F.when(between(m["text"], 13, 19), _luhn(m["text"])).otherwise(False))
    return F.filter(_matches(PHONE, F.contains("t", F.lit("+"))), lambda m: between(m["text"], 9, 15))


def trusted_patterns(seen: DataFrame, uses: DataFrame, rounds: int = 3, confidence: float = 0.6, least: int = 3) -> DataFrame:
    """The column ``pattern`` of those that introduce identifiers.

    ``seen`` has a row per token and pattern before it: pattern, instance, seed (boolean), n;
    ``uses`` counts each pattern in the corpus.  At first only seeds are trusted.  In each round a
    pattern is trusted if it stands before ``least`` different trusted tokens and these make up
    the share ``confidence`` of all its uses; then the tokens after it are trusted, too.
    """
    edges = seen.join(uses, "pattern").checkpoint()
    trust = edges.withColumn("trusted", F.col("seed"))
    for n in range(rounds):
        known = trust.where("trusted").groupBy("pattern").agg(
            F.count_distinct("instance").alias("instances"), (F.sum("n") / F.first("uses")).alias("share")
        )
        patterns = known.where((F.col("instances") >= least) & (F.col("share") >= confidence)).select("pattern").checkpoint()
        if n < rounds - 1:
            found = edges.join(patterns, "pattern", "left_semi").select("instance").distinct().withColumn("found", F.lit(True))
            trust = edges.join(found, "instance", "left").withColumn("trusted", F.col("seed") | F.col("found").isNotNull())
    return patterns


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")


def _patterns(words: Column, at: Column) -> Column:
    """Hashes of the one, two and three words that end with the word number ``at``."""
    phrase = lambda n: F.when(at >= n, F.xxhash64(*(F.get(words, at - i) for i in range(n, 0, -1))))
    return F.filter(F.array(phrase(1), phrase(2), phrase(3)), lambda p: p.isNotNull())


def _pattern_uses(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """How often each wanted pattern stands in column ``t``.

    Every place in a text begins one phrase of each length.  Only those that are wanted leave the
    task they are read in, as long as their hashes are few enough to send to every task.
    """
    words = texts.select(F.array_remove(F.split(F.lower("t"), r"[^\p{L}]+"), "").alias("a"))
    after = lambda n: F.slice("a", n + 1, F.greatest(F.size("a") - n, F.lit(0)))
    places = words.select(F.inline(F.arrays_zip(F.col("a"), after(1).alias("b"), after(2).alias("c"))))
    phrases = F.array(F.xxhash64("a"), F.when(F.col("b").isNotNull(), F.xxhash64("a", "b")), F.when(F.col("c").isNotNull(), F.xxhash64("a", "b", "c")))
    wanted = F.broadcast(wanted) if wanted.count() <= SENT else wanted
    return places.select(F.explode(phrases).alias("pattern")).join(wanted, "pattern", "left_semi").groupBy("pattern").agg(F.count("*").alias("uses"))


def _seeds_marked() -> Column:
    """Column ``tokens`` with a flag on those that hold one of the matches in ``base``.

    From the last place to the first, the latest match passed is the next one after a token's start.
    """
    kind = "struct<start:int,end:int,first:int,last:int,instance:bigint,patterns:array<bigint>>"
    matches = F.transform("base", lambda b: F.struct(b["start"].alias("at"), F.lit(True).alias("match"), F.lit(None).cast(kind).alias("token")))
    tokens = F.transform("tokens", lambda t: F.struct(t["start"].alias("at"), F.lit(False).alias("match"), t.cast(kind).alias("token")))

    def step(after: Column, item: Column) -> tuple[Column, Column]:
        token = F.struct(*(item["token"][f].alias(f) for f in (*PLACE, "instance", "patterns")), (after < item["token"]["end"]).alias("seed"))
        return F.when(item["match"], item["at"]).otherwise(after), F.when(item["match"], F.array().cast(marked)).otherwise(F.array(token))

    marked = f"array<{kind[:-1]},seed:boolean>>"
    return _gathered(F.sort_array(F.concat(matches, tokens), asc=False), F.lit((1 << 31) - 1), step, marked)


def find_identifiers(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and ``spans`` per row of ``docs``: an array of kind and place.

    Spans are in order of kind and start.  Kind counts ``KINDS`` from 0; the number after them
    is for identifiers found by context, which never overlap the others.  Places are start and
    end in code points, first and last in bytes, the ends exclusive.  A null text counts as empty.
    """
    work_root(docs.sparkSession)
    texts = docs.select("doc_id", whole_text().alias("t"))

    def base(kind: str, number: int) -> Column:
        return F.transform(_base(kind), lambda m: F.struct(F.lit(number).alias("kind"), *(m[f].alias(f) for f in PLACE)))

    def token(m: Column) -> Column:
        """A token without the marks that end it, and the patterns before it."""
        bare = F.regexp_replace(m["text"], r"[.,;:!?)\]\"']++$", "")
        end = m["start"] + F.char_length(bare)
        return F.struct(
            m["start"].alias("start"), end.alias("end"), m["first"].alias("first"), (m["first"] + F.octet_length(bare)).alias("last"),
            F.xxhash64(F.lower(bare)).alias("instance"), _once(_words(m["before"]), lambda w: _patterns(w, F.size(w))).alias("patterns"),
        )

    found = texts.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.xxhash64("t").alias("text_hash"),
        F.concat(*(base(kind, i) for i, kind in enumerate(KINDS))).alias("base"),
        F.transform(_matches(TOKEN, F.col("t").rlike("[0-9@]")), token).alias("tokens"),
    ).withColumn("tokens", _seeds_marked()).checkpoint()
    tokens = found.select("row", F.explode("tokens").alias("token")).select("row", "token.*").where(F.size("patterns") > 0)
    tokens = tokens.withColumn("pattern", F.explode("patterns")).drop("patterns")
    seen = tokens.groupBy("pattern", "instance", "seed").agg(F.count("*").alias("n"))
    wanted = seen.groupBy("pattern").agg(F.count("*").alias("instances")).where("instances >= 3").select("pattern").checkpoint()
    trusted = trusted_patterns(seen, _pattern_uses(texts, wanted))
    place = F.struct(F.lit(len(KINDS)).alias("kind"), *PLACE)
    added = tokens.where("NOT seed").join(trusted, "pattern", "left_semi").groupBy("row").agg(F.array_sort(F.collect_set(place)).alias("added"))
    spans = F.concat("base", F.coalesce("added", F.array().cast("array<struct<kind:int,start:int,end:int,first:int,last:int>>")))
    return found.join(added, "row", "left").select("doc_id", "text_hash", spans.alias("spans"))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, (*KINDS, FOUND)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def identifier_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, the number of matches of each fixed pattern (n_email, n_ip,
    n_card, n_phone), base_sha256 (of their places) and spans (all places), written as
    kind:start:end, joined by commas."""
    spans = F.col("spans")
    count = lambda number: F.size(F.filter(spans, lambda s: s["kind"] == number)).cast("long")
    return find_identifiers(docs).select(
        "doc_id",
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
        F.sha2(_written(F.filter(spans, lambda s: s["kind"] < len(KINDS))), 256).alias("base_sha256"),
        _written(spans).alias("spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each identifier in the text replaced by its kind in brackets.

    Where matches of several kinds overlap, they are replaced together, under the name of the
    one that starts first.  Texts without identifiers, null ones too, stay as they are.
    """
    names = F.array(*map(F.lit, (*KINDS, FOUND)))
    places = (
        find_identifiers(docs)
        .where(F.size("spans") > 0)
        .dropDuplicates(["doc_id", "text_hash"])
        .select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("spans").alias("__spans"))
    )
    joined = docs.join(places, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64(whole_text()) == F.col("__hash")), "left")
    ordered = F.array_sort(F.transform("__spans", lambda s: F.struct(s["first"], s["last"], s["kind"])))
    data, size = F.col("text").cast("binary"), F.octet_length("text")
    cut = lambda a, b: F.substring(data, a + 1, b - a).cast("string")

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        parts = F.array(cut(at, span["first"]), F.concat(F.lit("["), F.get(names, span["kind"]), F.lit("]")))
        return F.greatest(at, span["last"]), F.when(span["first"] >= at, parts).otherwise(F.array().cast("array<string>"))

    pieces = _gathered(ordered, F.lit(0), step, "array<string>")
    rest = cut(F.array_max(F.transform("__spans", lambda s: s["last"])), size)
    text = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(F.concat(F.array_join(pieces, ""), rest))
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))
