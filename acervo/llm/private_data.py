"""Find personal data: by patterns, and by the contexts that these matches share.

Emails, IP addresses, card and phone numbers are found by their form.  They are
the seeds of a bootstrap: words before an identifier and beginnings of
identifiers are lexical patterns; patterns and the mentions they hold score each
other in turn, so confident patterns reveal identifiers of unknown forms.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.llm.common import row_key, saved

_LOCAL, _NAME = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: Kind -> form.  A run of characters is entered at its start, or where the last
#: match ended, and never given back, so the time is linear in the text.
FORMS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_NAME}++(?:\.{_NAME}++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character that every match of a kind has; texts without it are passed over.
_SIGNS = {"email": "@", "ip": ".", "phone": "+"}
_BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Kind of the identifiers that contexts reveal.
LEARNED = "id"
#: Takes the place of what a form has matched, when further identifiers are sought.
_TAKEN = "\0"
_DIGIT_WORD = r"[^0-9\x00\x20\x09-\x0D]*+[0-9][^\x00\x20\x09-\x0D]*+"
_WORD = rf"(?<![^\x00\x20\x09-\x0D]){_DIGIT_WORD}"
#: Neighbouring words of one line that all hold a digit.
_RUN = rf"{_WORD}(?:[\x20\x09]++{_DIGIT_WORD})*+"
#: Times that patterns and mentions score each other, and the score of a find.
ITERATIONS, CONFIDENT = 3, 0.8

#: Matches of one text that are worked on together.
BLOCK = 256

_SPAN = "array<struct<kind:string,start:int,end:int>>"
_MENTION = "array<struct<kind:string,start:int,end:int,value:string,context:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` have a valid check digit."""

    def weighed(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * (F.lit(1) + i % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.transform(F.split(F.reverse(_digits(value)), "(?<=.)(?=.)"), weighed), F.lit(0), lambda a, x: a + x)
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _with(value: Column, use) -> Column:
    """``use`` of ``value``, which is worked out once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items; an empty one gives one empty block."""

    def cut(whole: Column) -> Column:
        last = F.floor(F.greatest(F.size(whole) - 1, F.lit(0)) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(whole, i * BLOCK + 1, F.lit(BLOCK)))

    return _with(items, cut)


def _running(numbers: Column, add) -> Column:
    """Running totals of an array of numbers from 0 on by ``add``.

    An array that grows is copied at every step, so it grows within blocks only.
    """

    def scan(values: Column, first: Column) -> Column:
        def step(state: Column, x: Column) -> Column:
            total = add(state["total"], x)
            return F.struct(total.alias("total"), F.concat(state["all"], F.array(total)).alias("all"))

        start = F.struct(first.alias("total"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(values, start, step, lambda state: state["all"])

    def join(blocks: Column) -> Column:
        totals = scan(F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), add)), F.lit(0))
        firsts = F.slice(F.concat(F.array(F.lit(0)), totals), 1, F.size(blocks))
        return F.flatten(F.zip_with(blocks, firsts, scan))

    return _with(_blocks(numbers), join)


def _mentions(text: Column, form: str, kind: str, valid=lambda value: F.lit(True)) -> Column:
    """Valid matches in order: kind, start, end, value and context, the word before.

    A match's place follows from the lengths of the pieces between matches.
    """
    pieces = F.split(text, form)

    def paired(found: Column) -> Column:
        before = F.zip_with(
            F.slice(F.concat(F.array(F.lit("")), found), 1, F.size(found)), F.slice(pieces, 1, F.size(found)),
            lambda last, piece: F.struct(F.right(last, F.lit(40)).alias("last"), piece.alias("piece")),
        )
        return F.zip_with(found, before, lambda value, b: F.struct(value.alias("value"), b["last"].alias("last"), b["piece"].alias("piece")))

    def mention(match: Column, end: Column) -> Column:
        before = F.right(F.concat(match["last"], match["piece"]), F.lit(40))
        word = F.lower(F.regexp_extract(before, r"(\x00|[^\x00\x20\x09-\x0D]+)[\x20\x09-\x0D]*\z", 1))
        return F.struct(
            F.lit(kind).alias("kind"), (end - F.length(match["value"])).alias("start"), end.alias("end"),
            match["value"].alias("value"), word.alias("context"),
        )

    def placed(matches: Column) -> Column:
        ends = _running(F.transform(matches, lambda m: F.length(m["piece"]) + F.length(m["value"])), lambda a, x: a + x)
        return F.filter(F.zip_with(matches, ends, mention), lambda m: valid(m["value"]))

    return _with(_with(F.regexp_extract_all(text, F.lit(form), 0), paired), placed).cast(_MENTION)


def _of_kind(text: Column, kind: str) -> Column:
    sign = F.contains(text, F.lit(_SIGNS[kind])) if kind in _SIGNS else text.rlike("[0-9]")
    return F.when(sign, _mentions(text, FORMS[kind], kind, lambda value: _valid(kind, value))).otherwise(F.array().cast(_MENTION))


def _replaced(text: Column, spans: Column, new) -> Column:
    """``text`` with each of ``spans`` (start, end and more, by start) replaced by ``new(span, at)``.

    ``at`` is where the spans before end.  Each block of spans looks only at its own part of the text.
    """

    def block_text(block: Column) -> Column:
        first, last = F.get(block, F.lit(0))["at"], F.get(block, F.size(block) - 1)
        part = F.substring(text, first + 1, F.greatest(last["at"], last["span"]["end"]) - first)

        def pieces(own: Column) -> Column:
            gap = lambda c: F.substring(own, c["at"] - first + 1, F.greatest(c["span"]["start"] - c["at"], F.lit(0)))
            return F.array_join(F.transform(block, lambda c: F.concat(gap(c), new(c["span"], c["at"]))), "")

        return _with(part, pieces)

    def whole(all_spans: Column) -> Column:
        def joined(ends: Column) -> Column:
            before = F.slice(F.concat(F.array(F.lit(0)), ends), 1, F.size(ends))
            cuts = F.zip_with(all_spans, before, lambda span, at: F.struct(span.alias("span"), at.alias("at")))
            rest = F.substring(text, F.get(ends, F.size(ends) - 1) + 1, F.length(text))
            return F.concat(F.array_join(F.transform(_blocks(cuts), block_text), ""), rest)

        return _with(_running(F.transform(all_spans, lambda s: s["end"]), lambda a, x: F.greatest(a, x)), joined)

    return F.when(F.size(spans) == 0, text).otherwise(_with(spans, whole))


def _without(text: Column, seeds: Column) -> Column:
    """``text`` with every character of the seeds replaced, so that places stay."""
    spans = F.array_sort(F.transform(seeds, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    return _replaced(text, spans, lambda span, at: F.repeat(F.lit(_TAKEN), span["end"] - F.greatest(at, span["start"])))


def _candidates(found: DataFrame) -> DataFrame:
    """Seeds, runs and the words of longer runs: _doc, start, end, context, head, known and votes.

    A run's first word shares the run's context and beginning; these count once.
    """
    added = lambda known: {"known": F.lit(known), "votes": F.lit(True)}
    seeds = found.select("_doc", F.inline("seeds")).withColumns(added(True))
    runs = found.select("_doc", F.inline("runs")).withColumns(added(False))
    words = runs.filter(F.col("value").rlike(r"[\x20\x09]")).select(
        "_doc", F.col("start").alias("at"), F.col("context").alias("before"), F.inline(_mentions(F.col("value"), _WORD, LEARNED)), "known"
    )
    words = words.withColumns({
        "votes": F.col("start") > 0, "context": F.when(F.col("start") > 0, F.col("context")).otherwise(F.col("before")),
        "start": F.col("at") + F.col("start"), "end": F.col("at") + F.col("end"),
    })
    # What follows a number or another identifier has no word of its own; all such share a pattern.
    context = F.when(F.col("context").rlike(r"[0-9@\x00]"), "follows another").otherwise(F.concat(F.lit("after "), "context"))
    # A value of up to four characters is no beginning of a longer one.
    head = F.when(F.length("value") > 4, F.substring("value", 1, 4)).otherwise(F.concat("value", F.lit(" ")))
    return seeds.unionByName(runs).unionByName(words.drop("at", "before")).select(
        "_doc", "start", "end", context.alias("context"), F.concat(F.lit("begins "), head).alias("head"), "known", "votes"
    )


def _learned(found: DataFrame) -> DataFrame:
    """Mentions (_doc, start, end) that the patterns of known ones reveal."""
    mentions = saved(_candidates(found), "mentions")
    scored = mentions.withColumn("score", F.col("known").cast("double"))
    for _ in range(ITERATIONS):
        patterns = scored.filter("votes").select(F.explode(F.array("context", "head")).alias("pattern"), "score")
        # One more mention than seen, so that rare patterns stay doubtful.
        trust = saved(patterns.groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("trust")), "patterns")
        for role in ("context", "head"):
            scored = scored.join(trust.withColumnsRenamed({"pattern": role, "trust": f"by_{role}"}), role, "left")
        doubt = (1 - F.coalesce("by_context", F.lit(0.0))) * (1 - F.coalesce("by_head", F.lit(0.0)))
        scored = saved(scored.select(*mentions.columns, F.when(F.col("known"), 1.0).otherwise(1 - doubt).alias("score")), "scores")
    return scored.filter(~F.col("known") & (F.col("score") >= CONFIDENT)).select("_doc", "start", "end")


def find(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of every text as spans of code points, ends exclusive.

    Returns one row per input row: ``id_col``, _doc (a key of its content), base
    (spans by form: kind, start, end; in the order of the kinds, then of the
    starts) and learned (further ones that contexts reveal: words with a digit and
    runs of them; they don't overlap those of base, but a run may hold words that
    are listed too).  Null and empty texts have none; repeated rows have the same.
    """
    found = docs.select(F.col(id_col), row_key(id_col, text).alias("_doc"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    found = found.withColumn("seeds", F.concat(*[_of_kind(F.col("_text"), kind) for kind in FORMS]))
    found = found.withColumn("_rest", _without(F.col("_text"), F.col("seeds")))
    runs = F.when(F.col("_rest").rlike("[0-9]"), _mentions(F.col("_rest"), _RUN, LEARNED))
    found = saved(found.select(id_col, "_doc", "seeds", runs.alias("runs")), "found")
    base = F.transform("seeds", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).cast(_SPAN)
    span = F.struct(F.lit(LEARNED).alias("kind"), F.col("start"), F.col("end"))
    learned = _learned(found).groupBy("_doc").agg(F.array_sort(F.collect_set(span)).cast(_SPAN).alias("learned"))
    return found.select(id_col, "_doc", base.alias("base")).join(saved(learned, "learned"), "_doc", "left").withColumn(
        "learned", F.coalesce("learned", F.array().cast(_SPAN))
    )


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets."""
    spans = find(docs, id_col, text).filter("size(base) + size(learned) > 0")
    by_start = F.array_sort(
        F.transform(F.concat("base", "learned"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    spans = saved(spans.select("_doc", by_start.alias("_spans")).dropDuplicates(["_doc"]), "spans")
    joined = docs.withColumn("_doc", row_key(id_col, text)).join(spans, "_doc", "left")
    # An overlapping span only extends what is hidden.
    name = lambda span, at: F.when(span["start"] >= at, F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
    hidden = _replaced(F.col(text), F.col("_spans"), name)
    return joined.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(hidden)).select(*docs.columns)
