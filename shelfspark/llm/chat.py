"""Turn trees of replies into training conversations.

Every message names the message it answers.  Self-joins that double their
reach each round carry each message's path score up to the root, the branches
of each tree are ranked, and the same jumps, followed from the leaves of the
chosen ones, collect the messages on them; a path of n messages takes about log2(n) joins.
Each chosen path becomes one formatted text with the spans to train on.

The template is ``### role: text</turn>`` and a line feed per message.
Control strings inside roles and texts are escaped with backslashes, so the
formatted text can be read back exactly.  Null roles and texts count as
empty.  A parent that is null or not in the tree makes a root; messages that
lead round in a circle have no root and are left out, like those of no tree.  Equal scores go to the
longer branch, then to the smaller leaf.  Messages that share tree and node
are one message (the smallest role and text).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import materialize, ship_package

_END = "</turn>\n"
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Break up the template's control strings in a text; ``unescape`` restores it exactly.

    Only backslashes that could be read as an escape are doubled, so code and
    formulas keep theirs.
    """
    return re.sub(r"\\(?=[\\#/])|#(?=#)|(?<=<)/(?=turn>)", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\([\\#/])", r"\1", text)


def escape_role(role: str) -> str:
    return re.sub(r"[\\:#/]", r"\\\g<0>", role)


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", r"\1", role, flags=re.DOTALL)


def format_turns(turns: list[tuple[str, str]], trained: str = "assistant") -> tuple[str, list[int]]:
    """The formatted text, and start and end (code points) of each text by the ``trained`` role."""
    out, spans, size = [], [], 0
    for role, text in turns:
        head, body = f"### {escape_role(role)}: ", escape(text)
        if role == trained:
            spans += [size + len(head), size + len(head) + len(body)]
        out += [head, body, _END]
        size += len(head) + len(body) + len(_END)
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted text."""
    return [(unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def thread_messages(turns: DataFrame) -> DataFrame:
    """Messages (tree, node, parent, role, text, score) from rows in turn order: each answers the one before.

    Rows with equal turns follow by role and text; the score of a message is its length.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    return turns.select(F.col("conv_id").alias("tree"), node.alias("node"), "role", "text").select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
        F.coalesce(F.length("text"), F.lit(0)).cast("double").alias("score"))


def best_branches(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """(tree, leaf, rank, node, depth) of the messages on the best root-to-leaf paths of each tree.

    ``branches`` is how many paths of a tree to give, None for all; the root has the greatest depth.
    """
    links = messages.select("tree", "node", "parent", "score").where(F.col("tree").isNotNull())
    parents = links.where(F.col("parent").isNotNull()).select("tree", F.col("parent").alias("node")).distinct()
    known = links.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known")).distinct()
    reach = materialize(
        links.groupBy("tree", "node").agg(F.min("parent").alias("parent"), F.max("score").alias("score"))
        .join(known, ["tree", "parent"], "left")
        .select("tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), "score",
                F.lit(1).cast("long").alias("n")), "chat-links")
    longest = reach.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    climbing, arrived = reach.where(F.col("up").isNotNull()), reach.where(F.col("up").isNull())
    jumps = []
    # What still climbs after as many steps as a tree has messages runs in a circle.
    while 2 ** len(jumps) <= 2 * longest and climbing.limit(1).count():
        jumps.append(climbing.select("tree", "node", "up"))
        above = arrived.unionByName(climbing).select(
            "tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"),
            F.col("n").alias("further"))
        reach = materialize(climbing.join(above, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"),
            (F.col("n") + F.col("further")).alias("n")), "chat-reach")
        climbing, arrived = reach.where(F.col("up").isNotNull()), arrived.unionByName(reach.where(F.col("up").isNull()))
    leaves = arrived.join(parents, ["tree", "node"], "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("n"), "node")
    path = leaves.withColumn("rank", F.row_number().over(order))
    if branches is not None:
        path = path.where(F.col("rank") <= branches)
    path = path.select("tree", F.col("node").alias("leaf"), "rank", "node", F.lit(0).cast("long").alias("depth"))
    for k, jump in enumerate(jumps):
        higher = path.join(jump, ["tree", "node"]).select(
            "tree", "leaf", "rank", F.col("up").alias("node"), (F.col("depth") + 2 ** k).alias("depth"))
        path = materialize(path.unionByName(higher), "chat-path")
    return path


def format_conversations(messages: DataFrame, trained: str = "assistant", branches: int | None = 1) -> DataFrame:
    """(tree, leaf, rank, formatted, spans) for the best ``branches`` of each tree, None for all; rank 1 is the best.

    ``spans`` holds start and end, in code points, of every text to train on.
    """
    ship_package(messages.sparkSession)
    texts = messages.groupBy("tree", "node").agg(F.min(F.struct(
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))).alias("turn"))
    turns = (best_branches(messages, branches).join(texts, ["tree", "node"]).groupBy("tree", "leaf", "rank")
             .agg(F.sort_array(F.collect_list(F.struct((-F.col("depth")).alias("at"), "turn"))).alias("turns")))
    turns = turns.select("tree", "leaf", "rank", F.col("turns.turn.role").alias("roles"), F.col("turns.turn.text").alias("texts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [format_turns(list(zip(r.as_py(), t.as_py())), trained)
                    for r, t in zip(batch.column(3), batch.column(4))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([m[0] for m in made], pa.string()),
                 pa.array([m[1] for m in made], pa.list_(pa.int64()))], names=["tree", "leaf", "rank", "formatted", "spans"])

    kind = lambda name: turns.schema[name].dataType.simpleString()
    return turns.mapInArrow(
        run, f"tree {kind('tree')}, leaf {kind('leaf')}, rank int, formatted string, spans array<long>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns, trained text and sizes."""
    ship_package(formatted.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = read_turns(text)
                trained = "".join(unescape(text[a:b]) for a, b in zip(spans[::2], spans[1::2]))
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), sha256(whole.encode()).hexdigest(), len(trained),
                             sha256(trained.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["tree"].dataType.simpleString()
    return formatted.select("tree", "formatted", "spans").mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")
