"""Repair the turn structure of conversations with the fewest edits.

A repaired conversation is empty or an optional system turn followed by user and assistant turns in
strict alternation. Each turn is kept (0), given the role that its place needs (1) or deleted (2), and an
empty turn may be inserted anywhere (5); an undeleted truncated turn costs 5 more. Blank and repeated
turns must go.

What may follow depends only on the last turn so far: nothing, system, user or assistant. So any stretch of
turns is a 4 x 4 table of least costs between these states, and so is a stretch of stretches. ``crossings``
finds the states between steps by divide and conquer: costs from the front and costs from the back meet in
the middle, which fixes the state there, and both halves follow on their own. No table of all turns and
states is kept. It is used twice: on stretches of up to ``TURNS_PER_STRETCH`` turns, which are worked on in
parallel, to find the states where they join, then on the turns of every stretch. A conversation of any
length is thus repaired by many tasks.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.tables import stored
from tallyline.operators.ranking import null_safe_join, rank_within

TURNS_PER_STRETCH = 10_000
SUMMARY = "struct<table:array<array<struct<cost:long,place:int>>>,illegal:long,first:string,last:string>"
WAY = "struct<cost:long,illegal:long,closing:string,states:array<int>>"
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: The role that a new or changed turn gets in each state, and the state it leads to.
NEEDED = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: Where a kept turn leads, by state and role initial.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
LEGAL = {"su", "ua", "au"}
FINE, CUT, GONE = "012"
WHITE = " \t\n\x0b\x0c\r"


def turn_step(initial: str, fault: str) -> tuple:
    """The cheapest edits of one turn between any two states: (cost, edits), ties to the least text."""
    table = [[None] * 4 for _ in STATES]
    for start, inserts in product(STATES, range(3)):
        state = start
        for _ in range(inserts):
            state = NEEDED[state][1]
        options = [(state, DELETE, "D")]
        if fault != GONE:
            extra = TRUNCATED if fault == CUT else 0
            options.append((NEEDED[state][1], REROLE + extra, "R"))
            if (state, initial) in KEPT:
                options.append((KEPT[state, initial], extra, "K"))
        for end, cost, edit in options:
            option = (cost + INSERT * inserts, "I" * inserts + edit)
            if table[start][end] is None or option < table[start][end]:
                table[start][end] = option
    return tuple(map(tuple, table))


TURN_STEPS = {initial + fault: turn_step(initial, fault) for initial in "suao" for fault in (FINE, CUT, GONE)}
#: After the last turn: what completes an open exchange. All ways end in one state.
CLOSE = tuple(((cost, edits), None, None, None) for cost, edits in [(0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, "")])


def costs_from(start: int, steps: list) -> list:
    """Per state the least cost of getting there, and its place in the order of the least audits with that cost.

    Audits that end with different states after the same turns always differ within those turns, so their
    order is settled by the order one step earlier and then by the edits of the step.
    """
    reached = [None] * 4
    reached[start] = (0, 0)
    for table in steps:
        best = [None] * 4
        for state, so_far in enumerate(reached):
            if so_far is not None:
                for end, step in enumerate(table[state]):
                    if step is not None:
                        option = (so_far[0] + step[0], so_far[1], step[1])
                        if best[end] is None or option < best[end]:
                            best[end] = option
        order = sorted(b[1:] for b in best if b is not None)
        reached = [None if b is None else (b[0], order.index(b[1:])) for b in best]
    return reached


def costs_to(end: int, steps: list) -> list:
    """Per state the least cost of getting from there to ``end``."""
    left = [None] * 4
    left[end] = 0
    for table in reversed(steps):
        left = [min((s[0] + rest for s, rest in zip(row, left) if s is not None and rest is not None), default=None)
                for row in table]
    return left


def crossings(steps: list, start: int, end: int) -> list[int]:
    """The states before, between and after the steps on the cheapest way, the audit-least one among equals."""
    if len(steps) <= 1:
        return [start, end]
    half = len(steps) // 2
    there, onward = costs_from(start, steps[:half]), costs_to(end, steps[half:])
    middle = min((s for s in STATES if there[s] is not None and onward[s] is not None),
                 key=lambda s: (there[s][0] + onward[s], there[s][1]))
    return crossings(steps[:half], start, middle)[:-1] + crossings(steps[half:], middle, end)


def turn_steps(codes: str) -> list:
    return [TURN_STEPS[codes[i:i + 2]] for i in range(0, len(codes), 2)]


def stretch_table(codes: str) -> list:
    """The step table of a whole stretch: per start and end state the cost, and the order of the audits."""
    steps = turn_steps(codes)
    return [costs_from(start, steps) for start in STATES]


def stretch_edits(codes: str, start: int, end: int) -> list[str]:
    """The edits of every turn of a stretch, each with the inserts before it."""
    steps = turn_steps(codes)
    states = crossings(steps, start, end)
    return [table[a][b][1] for table, a, b in zip(steps, states, states[1:])]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their place in the conversation, their first fault, and both role and fault as a short code."""
    missing = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    read = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), missing("role"), missing("text"))
    placed = rank_within(read, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()], "place")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    last = F.substring(F.rtrim(F.col("text"), F.lit(WHITE)), -1, 1)
    fault = F.when(last == "", "blank").when(seen, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    initial = F.substring("role", 1, 1)
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("o"),
                    F.when(F.col("fault").isNull(), FINE).when(F.col("fault") == "truncated", CUT).otherwise(GONE))
    return placed.withColumn("fault", fault).select("conv_id", "place", "turn", "role", "text", "fault", code.alias("code"))


def _stretch() -> Column:
    return F.floor((F.col("place") - 1) / TURNS_PER_STRETCH)


def _stretches(numbered: DataFrame) -> DataFrame:
    """Each stretch of a conversation with the codes of its turns in order."""
    ordered = F.sort_array(F.collect_list(F.struct("place", "code")))
    return numbered.groupBy("conv_id", _stretch().alias("stretch")).agg(
        F.array_join(F.transform(ordered, lambda t: t["code"]), "").alias("codes"))


def _summary(codes):
    initials = codes[::2]
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    return stretch_table(codes), illegal, initials[0], initials[-1]


def _joined(stretches):
    """States between the stretches of a conversation, its cost and its illegal neighbours."""
    parts = [s["summary"] for s in stretches]
    steps = [[[e and (e["cost"], e["place"]) for e in row] for row in p["table"]] for p in parts] + [CLOSE]
    states = crossings(steps, START, START)
    cost = sum(table[a][b][0] for table, a, b in zip(steps, states, states[1:]))
    illegal = sum(p["illegal"] for p in parts) + sum(p["last"] + q["first"] not in LEGAL for p, q in zip(parts, parts[1:]))
    return cost, illegal, CLOSE[states[-2]][START][1], states[:-1]


def _edits(codes, start, end, closing):
    return [*stretch_edits(codes, start, end), *([closing] if closing else [])]


def conversation_faults(numbered: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, and turns by their first fault."""
    of = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return numbered.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).alias("gaps"), of("blank"), of("duplicate"), of("truncated"))


def plan_repairs(numbered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(conversations, edits): cost and illegal neighbours of each conversation; edits of each stretch of it."""
    stretches = _stretches(numbered)
    joined = stretches.select("conv_id", "stretch", F.udf(_summary, SUMMARY)("codes").alias("summary")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("stretch", "summary"))).alias("parts"))
    joined = stored(joined.select("conv_id", F.udf(_joined, WAY)("parts").alias("way")).select("conv_id", "way.*"), "conversation-ways")
    last = F.size("states") - 2
    ends = joined.select("conv_id", "closing", "states", F.explode(F.sequence(F.lit(0), last)).alias("stretch")).select(
        "conv_id", F.col("stretch").cast("long"), F.get("states", F.col("stretch")).alias("start"),
        F.get("states", F.col("stretch") + 1).alias("end"), F.when(F.col("stretch") == last, F.col("closing")).alias("closing"))
    edits = null_safe_join(stretches, ends, ["conv_id", "stretch"], "inner").select(
        "conv_id", "stretch", F.udf(_edits, "array<string>")("codes", "start", "end", "closing").alias("edits"))
    return joined.select("conv_id", "cost", "illegal"), edits


def repaired_turns(numbered: DataFrame, edits: DataFrame) -> DataFrame:
    """Every edit in order: conv_id, edit (K, R, D or I), role and text; deleted turns keep theirs.

    The rows of a conversation follow each other in one partition. They are never held together: turns
    stream past the edits of their stretch, so a task needs memory for one stretch of edits only.
    """
    none = lambda kind: F.lit(None).cast(kind)
    rows = numbered.select("conv_id", _stretch().alias("stretch"), F.col("place").cast("long").alias("place"),
                           none("array<string>").alias("edits"), "role", "text")
    plans = edits.select("conv_id", "stretch", F.lit(0).cast("long").alias("place"), "edits", none("string").alias("role"),
                         none("string").alias("text"))
    both = rows.unionByName(plans).repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "place")
    conv = numbered.schema["conv_id"].dataType.simpleString()
    return both.mapInArrow(_apply_edits, f"conv_id {conv}, edit string, role string, text string")


def _apply_edits(batches):
    import pyarrow as pa

    schema, pending, state = None, [], START
    for batch in batches:
        schema = schema or pa.schema([batch.schema.field("conv_id"), *[(c, pa.string()) for c in ("edit", "role", "text")]])
        out = []

        def insert(conv, edits):
            nonlocal state
            for _ in range(edits.count("I")):
                role, state = NEEDED[state]
                out.append((conv, "I", role, ""))

        for conv, stretch, place, edits, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            if place == 0:
                state = state if stretch else START
                pending = edits[::-1]
                continue
            step = pending.pop()
            insert(conv, step)
            edit = step[-1]
            if edit == "K":
                state = KEPT[state, role[0]]
            elif edit == "R":
                role, state = NEEDED[state]
            out.append((conv, edit, role, text))
            if len(pending) == 1 and set(pending[0]) == {"I"}:
                insert(conv, pending.pop())
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*out)) or [[]] * 4, schema)], schema=schema)


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """Per conversation: its edits as one text and the sha256 of its repaired turns as ``role:text`` lines.

    ``repaired`` must come straight from :func:`repaired_turns`. A digest can only be taken in order, so
    one task streams through each conversation, holding none of its texts.
    """
    conv = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_digests, f"conv_id {conv}, audit string, repaired_sha256 string")


def _digests(batches):
    import hashlib

    import pyarrow as pa

    kind, conv, audit, digest, lines = None, None, None, None, 0

    def finished(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((kind, pa.string(), pa.string()))],
                                          names=["conv_id", "audit", "repaired_sha256"])

    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for this, edit, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            if audit is None or this != conv:
                if audit is not None:
                    done.append((conv, "".join(audit), digest.hexdigest()))
                conv, audit, digest, lines = this, [], hashlib.sha256(), 0
            audit.append(edit)
            if edit != "D":
                digest.update((("\n" if lines else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                lines += 1
        if done:
            yield finished(done)
    if audit is not None:
        yield finished([(conv, "".join(audit), digest.hexdigest())])


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and edits of the cheapest repair, and the digest of the result.

    ``turns`` needs conv_id, turn, role and text; other columns play no part. Missing roles and texts count
    as one space, missing turn numbers come first, and turns with equal numbers are taken by role, then text.
    Rows without a conv_id form one conversation. An empty table gives no rows.
    """
    numbered = stored(numbered_turns(turns), "numbered-turns")
    ways, edits = plan_repairs(numbered)
    report = null_safe_join(conversation_faults(numbered), ways, ["conv_id"], "inner")
    report = null_safe_join(report, repaired_digests(repaired_turns(numbered, edits)), ["conv_id"], "inner")
    return report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
