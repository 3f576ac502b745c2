"""Format preference pairs for training on chosen and rejected answers.

Both conversations of a pair usually begin with the same turns. Their longest
common run of turns is rendered once as the prompt, and what follows becomes
two completions with the character spans to train on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How one turn is written. A text cannot forge it, as "<|" in texts is split.
TURN = "concat('<|', coalesce(t.role, ''), '|>\\n', replace(coalesce(t.text, ''), '<|', '< |'), '<|end|>\\n')"
#: Characters before and after a turn's own text.
HEAD, TAIL = "length(coalesce(t.role, '')) + 5", "1"


def _completion(side: str) -> F.Column:
    """Text of the turns after the prompt, and the spans of its answers."""
    return F.expr(f"""
        aggregate(slice({side}, n_shared + 1, size({side})),
            struct('' AS text, CAST(array() AS array<struct<start: int, end: int>>) AS train),
            (s, t) -> struct(
                concat(s.text, {TURN}) AS text,
                IF(t.role = 'assistant',
                   concat(s.train, array(struct(length(s.text) + {HEAD} AS start,
                                                length(s.text) + length({TURN}) - {TAIL} AS end))),
                   s.train) AS train))""")


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render ``pairs(pair_id, chosen, rejected)`` as prompt and completions.

    ``chosen`` and ``rejected`` are arrays of ``struct(role, text)`` in turn
    order. Returns ``pair_id, n_shared, prompt`` and for each side its text and
    ``*_train``, the character spans ``[start, end)`` that count in training:
    the assistant's words and the mark that ends them. Everything else is
    masked.

    NULL turns of a pair, roles and texts count as empty. If one side is a
    beginning of the other, its completion is empty; for equal sides both are.
    Repeated pairs are formatted alike and other columns are ignored.
    """
    turns = "coalesce(filter({0}, t -> t IS NOT NULL), array())"
    differing = "transform(sequence(1, least(size(chosen), size(rejected))), i -> chosen[i - 1] <=> rejected[i - 1])"
    shared = f"""IF(least(size(chosen), size(rejected)) = 0, 0L, coalesce(
        nullif(array_position({differing}, false), 0L) - 1, CAST(least(size(chosen), size(rejected)) AS BIGINT)))"""
    prompt = f"array_join(transform(slice(chosen, 1, n_shared), t -> {TURN}), '')"
    return (
        pairs.select("pair_id", F.expr(turns.format("chosen")).alias("chosen"),
                     F.expr(turns.format("rejected")).alias("rejected"))
        .withColumn("n_shared", F.expr(shared).cast("int"))
        .select("pair_id", "n_shared", F.expr(prompt).alias("prompt"),
                _completion("chosen").alias("c"), _completion("rejected").alias("r"))
        .select("pair_id", "n_shared", "prompt", F.col("c.text").alias("chosen"),
                F.col("c.train").alias("chosen_train"), F.col("r.text").alias("rejected"),
                F.col("r.train").alias("rejected_train"))
    )
