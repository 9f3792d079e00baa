"""Quality rules as a ledger of failure bits, with policies applied afterwards.

Each rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so another policy, or the effect of leaving one
rule out, needs bitwise operations only and never reads the texts again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acervo.llm.words import covered, mix, prefix_sums, repeated, slices, span_hashes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

#: Rule name -> condition on the measurements under which a document fails.
#: A rule's bit is its position in this table; new rules go to the end.  The limits
#: of symbols (0.1 per word) and of the mean word length (3 to 10) are the customary
#: ones for web text.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
}

#: Policy version -> rules it enforces.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines", "short_words", "long_words"),
}

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def mask(rules: tuple[str, ...] | list[str]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


def _measure(column: pa.Array) -> dict[str, np.ndarray]:
    found: dict[str, list[np.ndarray]] = {name: [] for name in MEASURES}
    for part in slices(column):
        n_words = np.diff(part.word_bounds)
        # Code points: every byte that does not continue a UTF-8 sequence.
        points = np.concatenate(([0], np.cumsum((part.data & 0xC0) != 0x80, dtype=np.int64)))
        in_words = np.concatenate(([0], np.cumsum(points[part.ends] - points[part.starts])))

        first, docs = part.windows(3)
        words = part.word_hashes()
        keys = span_hashes(prefix_sums(words), first, first + 3)
        again = repeated(mix(keys + docs.astype(np.uint64)))
        repeats = covered(first[again], 3, len(words))

        # Lines: split at line feeds and at the documents' edges.
        breaks = np.flatnonzero(part.data == 10)
        line_starts = np.concatenate((part.bounds[:-1], breaks + 1))
        order = np.argsort(line_starts, kind="stable")
        line_docs = np.concatenate(
            (np.arange(part.n_docs), np.searchsorted(part.bounds, breaks, "right") - 1)
        )[order]
        line_starts = line_starts[order]
        order = np.lexsort((line_starts, line_docs))
        line_starts, line_docs = line_starts[order], line_docs[order]
        ends = np.full(len(line_starts), len(part.data))
        ends[:-1] = np.where(line_docs[1:] == line_docs[:-1], line_starts[1:] - 1, part.bounds[line_docs[:-1] + 1])
        worded = np.searchsorted(part.starts, ends) > np.searchsorted(part.starts, line_starts)
        line_starts, ends, line_docs = line_starts[worded], ends[worded], line_docs[worded]
        raw = prefix_sums(part.data.astype(np.uint64) + np.uint64(1))
        lines = mix(span_hashes(raw, line_starts, ends) + line_docs.astype(np.uint64))
        _, distinct = np.unique(lines, return_index=True)
        n_lines = np.bincount(line_docs, minlength=part.n_docs)

        found["n_words"].append(n_words)
        found["word_chars"].append(in_words[part.word_bounds[1:]] - in_words[part.word_bounds[:-1]])
        found["n_symbols"].append(part.per_doc(_SYMBOLS[part.data], part.bounds))
        found["n_dup_lines"].append(n_lines - np.bincount(line_docs[distinct], minlength=part.n_docs))
        found["n_repeat_words"].append(part.per_doc(repeats, part.word_bounds))
        found["n_lines"].append(n_lines)
    return {k: np.concatenate(v).astype(np.int64) if v else np.zeros(0, np.int64) for k, v in found.items()}


def ledger(docs: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
    """Add the measurements and ``failed``, one bit for each rule of :data:`RULES`.

    A null text has no words and fails as an empty one does.  Repeated rows are
    judged alike.  ``prefix`` keeps the new columns apart from columns of
    ``docs`` that have the same names.
    """
    names = [prefix + name for name in MEASURES]
    if clash := {*names, f"{prefix}failed"} & set(docs.columns):
        raise ValueError(f"columns {sorted(clash)} exist; choose a prefix")
    schema = T.StructType([*docs.schema.fields, *(T.StructField(n, T.LongType(), False) for n in names)])
    at = docs.columns.index(text)

    def measure(batches):
        for batch in batches:
            new = _measure(batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(new[m]) for m in MEASURES)], names=schema.names)

    out = docs.mapInArrow(measure, schema)
    bits = F.lit(0).cast("long")
    for i, condition in enumerate(RULES.values()):
        for name in MEASURES:
            condition = condition.replace(name, f"`{prefix}{name}`") if prefix else condition
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return out.withColumn(f"{prefix}failed", bits)


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a row of the ledger passes a policy version."""
    return F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) == 0


def ablation(entries: DataFrame, policy: str, failed: str = "failed") -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that only it rejects.

    Returns rule, n_failed and n_only; leaving the rule out would bring back
    ``n_only`` rows.  An empty ledger gives zeros.
    """
    bits = F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long"))
    sums = []
    for rule in POLICIES[policy]:
        bit = F.lit(mask((rule,))).cast("long")
        sums += [F.count_if(bits.bitwiseAND(bit) != 0).alias(f"f_{rule}"), F.count_if(bits == bit).alias(f"o_{rule}")]
    pairs = [F.struct(F.lit(r).alias("rule"), F.col(f"f_{r}").alias("n_failed"), F.col(f"o_{r}").alias("n_only")) for r in POLICIES[policy]]
    return entries.agg(*sums).select(F.inline(F.array(*pairs)))
