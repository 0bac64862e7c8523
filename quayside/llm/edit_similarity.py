"""Exact edit similarity filter that avoids the quadratic Levenshtein computation for most pairs."""

from pyspark.sql import DataFrame

# Unrelated texts need about 0.7 edits per character, so probing this many characters per allowed edit rejects them.
PROBE_CHARS_PER_EDIT = 1.55
# Up to this length, computing the Levenshtein distance directly is faster than any shortcut.
SHORT_CHARS = 100
# Chunk length for the piecewise bound. Both texts are split wherever a chunk of one appears unchanged in the other.
PIECE_CHARS = 10

# Characters deleted, inserted or substituted by a greedy word-level alignment of the two texts.
# The alignment is a valid edit script, so its cost is an upper bound on the edit distance.
_WALK_COST = """
    aggregate(
        sequence(0, size(a) + size(b)),
        struct(0 AS i, 0 AS j, 0L AS cost),
        (at, step) -> CASE
            WHEN get(a, at.i) <=> get(b, at.j)
                THEN struct(at.i + 1 AS i, at.j + 1 AS j, at.cost AS cost)
            WHEN get(a, at.i + 1) = get(b, at.j) AND get(a, at.i + 2) <=> get(b, at.j + 1)
                THEN struct(at.i + 1 AS i, at.j AS j, at.cost + length(a[at.i]) + 1 AS cost)
            WHEN get(a, at.i) = get(b, at.j + 1) AND get(a, at.i + 1) <=> get(b, at.j + 2)
                THEN struct(at.i AS i, at.j + 1 AS j, at.cost + length(b[at.j]) + 1 AS cost)
            ELSE struct(
                at.i + 1 AS i, at.j + 1 AS j, at.cost + greatest(length(get(a, at.i)), length(get(b, at.j))) + 1 AS cost
            )
        END
    ).cost
"""
# A much cheaper upper bound that only substitutes words at the same position.
_SWAP_COST = """
    aggregate(
        array_remove(zip_with(a, b, (x, y) -> if(x <=> y, 0, greatest(length(x), length(y)) + 1)), 0),
        0L,
        (cost, more) -> cost + more
    )
"""
# Exact fallback, quadratic in the text length.
_BY_WHOLE_TABLE = "levenshtein(x, y, allowed) >= 0"


def similar_pairs(pairs_df: DataFrame, min_similarity: float) -> DataFrame:
    """Keep rows whose word arrays `a` and `b` meet `min_similarity`, and drop those two columns.

    Similarity is 1 - Levenshtein distance / length of the longer text, with the words joined by spaces.
    The filter is a single predicate, so it is pushed into a join that produces `pairs_df` and failing pairs
    are never materialised.
    """
    max_length = "greatest(length(concat_ws(' ', a)), length(concat_ws(' ', b)))"
    max_edits = f"int(floor((1 - {min_similarity:.9f}) * longest))"
    direct_check = "levenshtein(concat_ws(' ', a), concat_ws(' ', b), allowed) >= 0"
    optimised_check = _strip_common_prefix_sql(
        _strip_common_prefix_sql(_within_edit_distance_sql())
    )
    is_similar = _let(
        f"if(longest <= {SHORT_CHARS}, {direct_check}, {optimised_check})",
        allowed=max_edits,
    )
    return pairs_df.filter(
        _let(_let(is_similar, longest=max_length), a="a", b="b")
    ).drop("a", "b")


def _within_edit_distance_sql() -> str:
    """Build SQL that checks whether word arrays `a` and `b` are within `allowed` edits, cheapest checks first.

    Trimming the same number of characters from the same end of two texts never increases their distance. A pair
    whose prefixes or suffixes exceed the limit can therefore be rejected without computing the full matrix.
    """
    trim_length = (
        f"greatest(length(x), length(y)) - int({PROBE_CHARS_PER_EDIT}D * allowed)"
    )
    affix_exceeds_limit = " OR ".join(
        f"levenshtein({side}(x, length(x) - surplus), {side}(y, length(y) - surplus)) > allowed"
        for side in ("left", "right")
    )
    # Both word-level bounds pay for every word that appears in only one of the texts.
    shares_most_words = "length(concat_ws(' ', array_except(a, b))) <= allowed"
    shares_most_words += " AND length(concat_ws(' ', array_except(b, a))) <= allowed"
    predicate = f"""
        CASE WHEN abs(length(x) - length(y)) > allowed THEN false
             WHEN greatest(length(x), length(y)) <= allowed THEN true
             WHEN {shares_most_words} AND ({_SWAP_COST} <= allowed OR {_WALK_COST} <= allowed) THEN true
             WHEN {_within_piecewise_distance_sql()} THEN true
             WHEN {_let(f"surplus > 0 AND ({affix_exceeds_limit})", surplus=trim_length)} THEN false
             ELSE {_BY_WHOLE_TABLE} END
    """
    return _let(predicate, x="concat_ws(' ', a, '')", y="concat_ws(' ', b, '')")


def _within_piecewise_distance_sql() -> str:
    """Build SQL that checks whether the per-chunk edit distances of `x` and `y` sum to at most `allowed`.

    Only small matrices along the diagonal are computed. The sum is an upper bound for any choice of split points,
    so true is conclusive and false is not.
    """

    def total_cost_sql(x_chunk: str, y_chunk: str) -> str:
        return "at.cost + " + _let(
            "if(p = q, 0, levenshtein(p, q))", p=x_chunk, q=y_chunk
        )

    def within_budget_sql(position: str) -> str:
        return f"at.cost <= allowed AND {position} - at.i <= allowed + {PIECE_CHARS}"

    is_usable_match = (
        "found > 0 AND at.cost + abs(found - at.j - cut + at.i) <= allowed"
    )
    updated_cost = total_cost_sql(
        "substr(x, at.i, cut - at.i)", "substr(y, at.j, found - at.j)"
    )
    next_state = _let(
        f"if({is_usable_match}, struct(cut AS i, found AS j, {updated_cost} AS cost), at)",
        found=f"locate(substr(x, cut, {PIECE_CHARS}), y, at.j)",
    )
    last_chunk = f"int(greatest(length(x) - {PIECE_CHARS}, 0) DIV {PIECE_CHARS})"
    # Spark does not push a predicate into a join if it contains sequence() with a step argument.
    return f"""
        aggregate(
            transform(sequence(0, {last_chunk}), piece -> 1 + piece * {PIECE_CHARS}),
            struct(1 AS i, 1 AS j, 0L AS cost),
            (at, cut) -> if({within_budget_sql("cut")}, {next_state}, at),
            at -> {within_budget_sql("length(x)")} AND {total_cost_sql("substr(x, at.i)", "substr(y, at.j)")} <= allowed
        )
    """


def _strip_common_prefix_sql(body: str) -> str:
    """Rebind `a` and `b` in `body`: strip their common prefix, which costs no edits, and reverse the remainder."""
    first_mismatch = "int(array_position(array_append(zip_with(a, b, (x, y) -> x <=> y), false), false))"
    remainders = {
        name: f"reverse(slice({name}, first_change, size({name})))" for name in "ab"
    }
    return _let(_let(body, **remainders), first_change=first_mismatch)


def _let(body: str, **values: str) -> str:
    """Bind one or two named `values` in the SQL expression `body`, so that each is evaluated only once."""
    names = ", ".join(values)
    arrays = ", ".join(f"array({value})" for value in values.values())
    if len(values) == 1:
        return f"transform({arrays}, {names} -> {body})[0]"
    return f"zip_with({arrays}, ({names}) -> {body})[0]"
