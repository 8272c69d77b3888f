"""Quality rules learned from labelled documents, as ordered Spark conditions.

Every document is described by counts that Spark computes from its text. A decision list is learned
from the counts of labelled documents by sequential covering: a rule grows threshold by threshold on
one part of the examples until it covers no good document, is pruned on the other part, and the
documents it covers are set aside before the next rule grows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.session import write_table

WINDOW = 5               # words in a window that counts as repeated
MAX_EXAMPLES = 20_000    # most labelled documents that rules are learned from
MIN_PRECISION = 0.9      # share of bad documents among those that a rule covers
MAX_RULES = 16
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
# Shares that rules set thresholds on, as (count, of what).
SHARES = {"mean_word_chars": ("word_chars", "n_words"), "symbol_share": ("n_symbols", "word_chars"),
          "dup_line_share": ("n_dup_lines", "n_lines"), "repeat_share": ("n_repeat_words", "n_words"),
          "capital_share": ("n_capitals", "word_chars")}
Rule = list[tuple[str, str, float]]  # conditions (share, "<=" or ">=", threshold), all of which must hold

_SPACE = r"\x20\x09-\x0D"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs again, from the array of all windows' hashes."""
    def covered(pairs: Column) -> Column:
        def again(pair: Column, i: Column) -> Column:
            near = [F.get(pairs, i + step)["hash"] == pair["hash"] for step in (-1, 1)]
            return F.coalesce(near[0], F.lit(False)) | F.coalesce(near[1], F.lit(False))

        def width(places: Column) -> Column:
            steps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return _let(F.array_sort(F.transform(F.filter(pairs, again), lambda pair: pair["at"])), width)

    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _let(pairs, covered)).otherwise(0)


def text_counts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", also: tuple[str, ...] = ()) -> DataFrame:
    """The id, the columns ``also`` and COUNTS of every row; a null text has no words.

    Words are runs without ASCII white space and ``word_chars`` their characters. ``n_symbols``
    counts #*$%&|<>, ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in 5-word windows that occur more than once in the text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, f"[{_SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    windows = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: F.xxhash64(*[F.get("words", i + step) for step in range(WINDOW)])))
    split = df.select(F.col(id_col), *also, words.alias("words"), lines.alias("lines"),
                      F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
                      F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"))
    counted = split.select(id_col, *also, "n_symbols", "n_capitals", F.size("words").alias("n_words"),
                           F.length(F.array_join("words", "")).alias("word_chars"), F.size("lines").alias("n_lines"),
                           (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), windows.alias("windows"))
    repeated = F.coalesce(_repeated_words(F.col("windows")), F.lit(0)).alias("n_repeat_words")
    return counted.withColumn("n_repeat_words", repeated).select(id_col, *also, *[F.col(c).cast("long") for c in COUNTS])


def share(name: str) -> Column:
    """A share of SHARES as a column; 0 where there is nothing to share."""
    count, of = SHARES[name]
    return F.coalesce(F.col(count) / F.nullif(F.col(of), F.lit(0)), F.lit(0.0))


def covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    """Which examples meet all conditions of a rule."""
    size = len(next(iter(values.values())))
    return reduce(np.logical_and, [values[n] <= t if sign == "<=" else values[n] >= t for n, sign, t in rule], np.ones(size, bool))


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[str, str, float] | None:
    """The threshold with the highest information gain for the bad examples it keeps."""
    before, best, choice = np.log2(bad.mean()), 0.0, None
    for name, column in values.items():
        for sign in ("<=", ">="):
            order = np.argsort(column if sign == "<=" else -column, kind="stable")
            kept_bad, kept = np.cumsum(bad[order]), np.arange(1, len(bad) + 1)
            last = np.append(column[order][1:] != column[order][:-1], False) & (kept_bad > 0)
            if last.any():
                at = np.flatnonzero(last)
                gain = kept_bad[at] * (np.log2(kept_bad[at] / kept[at]) - before)
                if gain.max() > best + 1e-9:
                    top = at[gain.argmax()]
                    inner, outer = column[order][top], column[order][top + 1]
                    best, choice = gain.max(), (name, sign, float((inner + outer) / 2))
    return choice


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, seed: int = 7) -> list[Rule]:
    """An ordered list of rules that cover bad examples.

    Each rule grows on two thirds of the examples that are left and is pruned on the rest. Learning
    ends when a rule covers no bad example of that rest or fewer than MIN_PRECISION of bad ones.
    """
    rules, chance = [], np.random.default_rng(seed)
    while bad.any() and len(rules) < MAX_RULES:
        grow = chance.random(len(bad)) < 2 / 3
        rule, here = [], grow.copy()
        while bad[here].any() and not bad[here].all():
            condition = _best_condition({n: v[here] for n, v in values.items()}, bad[here])
            if condition is None:
                break
            rule.append(condition)
            here = grow & covers(rule, values)

        def worth(rule: Rule) -> float:
            hit = covers(rule, values) & ~grow
            return (2 * bad[hit].sum() - hit.sum()) / hit.sum() if hit.any() else -1.0

        rule = max((rule[:size] for size in range(len(rule), 0, -1)), key=worth, default=[])
        if not rule or worth(rule) < 2 * MIN_PRECISION - 1:
            break
        rules.append(rule)
        left = ~covers(rule, values)
        values, bad = {n: v[left] for n, v in values.items()}, bad[left]
    return rules


def rejected_by(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that covers a row; 0 if none does."""
    def holds(rule: Rule) -> Column:
        return reduce(lambda a, b: a & b, [share(n) <= t if sign == "<=" else share(n) >= t for n, sign, t in rule])

    if not rules:
        return F.lit(0)
    verdict = F.when(holds(rules[0]), 1)
    for number, rule in enumerate(rules[1:], 2):
        verdict = verdict.when(holds(rule), number)
    return verdict.otherwise(0)


def judge(df: DataFrame, labels: DataFrame, is_bad: Column, run_dir: str, id_col: str = "doc_id",
          text_col: str = "text", also: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``df``: the id, the columns ``also``, COUNTS, ``base_failed``, ``rule`` and ``kept``.

    A text fails at once with fewer than 10 words or with more than a fifth of them in repeated
    windows. The others are judged by a decision list learned from up to MAX_EXAMPLES labelled
    documents among them; ``is_bad`` is a condition on the columns of ``labels``, and rows where it
    is null are no examples. ``rule`` is the number of the rule that rejected a row, else 0. Without
    labels nothing more is rejected.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = write_table(text_counts(df, id_col, text_col, also).withColumn("base_failed", failed), f"{run_dir}/counts")
    judged = labels.select(id_col, is_bad.alias("bad")).where("bad is not null")
    examples = (rows.where("not base_failed").join(judged, id_col)
                .select("bad", *[share(name).alias(name) for name in SHARES], F.xxhash64(id_col, F.lit(7)).alias("draw"))
                .orderBy("draw").limit(MAX_EXAMPLES).collect())
    values = {name: np.array([row[name] for row in examples]) for name in SHARES}
    rules = learn_rules(values, np.array([row["bad"] for row in examples], bool))
    return rows.withColumn("rule", F.when(F.col("base_failed"), 0).otherwise(rejected_by(rules))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("rule") == 0))
