"""Repair of conversations whose turns are lost, repeated, cut short or given to the wrong role.

A repaired conversation is an optional system turn and then pairs of a user's and an assistant's
turn. The cheapest edits that lead there are found by iterative-deepening A*: a depth-first search
tries the edits in the order of their initials, and gives up beyond a bound on the cost, which
grows until a path is accepted. What a failed search learns about a state is kept for the next one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: White space that a text may end with, and marks that end a sentence.
BLANKS, ENDS = " \t\n\v\f\r", ".!?"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: What an undeleted truncated turn costs besides its edit.
TRUNCATED_COST = 3
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: What was said last. A conversation may end at the start or after the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Who speaks next, and the role's name.
NEXT = {START: (USER, "user"), SYSTEM: (USER, "user"), USER: (ASSISTANT, "assistant"), ASSISTANT: (USER, "user")}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: A turn of a repaired conversation: its id, its place, who speaks and what.
Turn = tuple[int | None, int, str, str]
TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
AUDIT = pa.schema([(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                  + [("audit", pa.string()), ("repaired_sha256", pa.string())])
#: Rows that the search looks at before it looks at those in front of them, too.
STRIDE = 16


class _Search:
    """Cheapest edits of one conversation, given the initials and faults of its turns."""

    def __init__(self, initials: str, faults: bytes) -> None:
        self.initials, self.faults, self.end = initials, faults, len(initials)
        # A lower bound on what each state still costs: first from each turn alone, then as learned.
        self.alone = alone = [0] * (self.end + 1)
        for i in range(self.end - 1, -1, -1):
            cut = TRUNCATED_COST * (faults[i] == TRUNCATED)
            least = COST[DELETE] if faults[i] in (BLANK, DUPLICATE) else min(
                COST[DELETE], cut + (0 if initials[i] in "sua" else COST[REROLE]))
            alone[i] = alone[i + 1] + least
        self.least = [[least] * 4 for least in alone]
        self.least[self.end] = [0, 2 * COST[INSERT], COST[INSERT], 0]

    def _edits(self, i: int, said: int) -> list[tuple[str, int, int, int]]:
        """Edits open in a state, by initial: (initial, cost, next turn, what was said last)."""
        following = NEXT[said][0]
        insert = (INSERT, COST[INSERT], i, following)
        if i == self.end:
            return [insert]
        found = [(DELETE, COST[DELETE], i + 1, said), insert]
        if self.faults[i] not in (BLANK, DUPLICATE):
            cut = TRUNCATED_COST * (self.faults[i] == TRUNCATED)
            own = INITIALS.get(self.initials[i])
            if own == following or own == SYSTEM and said == START:
                found.append((KEEP, COST[KEEP] + cut, i + 1, own))
            found.append((REROLE, COST[REROLE] + cut, i + 1, following))
        return found

    def _within(self, i: int, said: int, bound: int, known: int) -> str | None:
        """The first accepted path of at most ``bound``, depth first; else the bounds are raised.

        At turn ``known`` what each state costs is certain, so that a path there is good."""
        path: list[str] = []
        stack = [(i, said, bound, iter(self._edits(i, said)))]
        while stack:
            i, said, left, edits = stack[-1]
            if i == known and (i < self.end or said in (START, ASSISTANT)):
                return "".join(path)
            for name, cost, j, after in edits:
                if cost + self.least[j][after] <= left:
                    path.append(name)
                    stack.append((j, after, left - cost, iter(self._edits(j, after))))
                    break
            else:
                self.least[i][said] = min(c + self.least[j][after] for _, c, j, after in self._edits(i, said))
                stack.pop()
                if path:
                    path.pop()
        return None

    def _cheapest(self, i: int, said: int, known: int) -> str:
        while (path := self._within(i, said, self.least[i][said], known)) is None:
            pass
        return path

    def run(self) -> tuple[str, int]:
        """The edits' initials and their cost.

        The last turns are searched first: with their bounds learned, a long conversation takes
        time in proportion to its length.
        """
        known = self.end
        while known > STRIDE:
            self._raise(known - STRIDE, known)
            for said in (START, SYSTEM, USER, ASSISTANT):
                self._cheapest(known - STRIDE, said, known)
            known -= STRIDE
        self._raise(0, known)
        return self._cheapest(0, START, self.end), self.least[0][START]

    def _raise(self, first: int, known: int) -> None:
        """Add what is certain at turn ``known`` to the bounds of the turns before it."""
        rest = min(self.least[known]) - self.alone[known]
        for i in range(first, known):
            self.least[i] = [self.alone[i] + rest] * 4


def cheapest_edits(initials: str, faults: bytes) -> tuple[str, int]:
    """Initials of the cheapest edits that repair a conversation, ties to the ASCII-least, and their cost."""
    return _Search(initials, faults).run()


class _Conversation:
    """What is known of a conversation while its rows pass by: first without texts, then with them."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.turns, self.initials, self.faults = conv_id, set(), [], bytearray()
        self.seen: set[tuple[str, bytes]] = set()
        self.edits: str | None = None
        self.cost = self.at = self.position = 0
        self.said, self.digest = START, hashlib.sha256()

    def note(self, turn: int | None, role: str, text_key: bytes, blank: bool, ended: bool) -> None:
        self.turns.add(turn)
        self.initials.append(role[:1] or " ")
        key = (role, text_key)
        self.faults.append(BLANK if blank else DUPLICATE if key in self.seen else SOUND if ended else TRUNCATED)
        self.seen.add(key)

    def _turn(self, role: str, text: str) -> Turn:
        self.digest.update(("\n" * (self.position > 0) + f"{role}:{text}").encode())
        self.position += 1
        return self.conv_id, self.position - 1, role, text

    def inserted(self) -> Iterator[Turn]:
        """Turns that are put in before the next row, or at the end."""
        while self.edits and self.edits[self.at:self.at + 1] == INSERT:
            self.said, role = NEXT[self.said]
            self.at += 1
            yield self._turn(role, "")

    def edited(self, role: str, text: str) -> Iterator[Turn]:
        """The next row after its edit, and what is put in before it."""
        if self.edits is None:
            self.edits, self.cost = cheapest_edits("".join(self.initials), bytes(self.faults))
        yield from self.inserted()
        edit = self.edits[self.at]
        self.at += 1
        if edit == KEEP:
            self.said = INITIALS[role[0]]
            yield self._turn(role, text)
        elif edit == REROLE:
            self.said, role = NEXT[self.said]
            yield self._turn(role, text)

    def audit(self) -> tuple:
        turns, joined = self.turns - {None}, "".join(self.initials)
        legal = sum(joined.count(pair) for pair in ("su", "ua", "au"))
        return (self.conv_id, max(turns) - min(turns) + 1 - len(turns) if turns else 0,
                *(self.faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)),
                max(len(joined) - 1, 0) - legal, self.cost, self.edits or "", self.digest.hexdigest())


def _in_order(rows: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Each conversation's rows in one task, twice: first what the search needs, then the texts."""
    text = F.coalesce("text", F.lit(" "))
    end = F.rtrim(text, F.lit(BLANKS))
    known = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                        F.substring(text, 1, 64).alias("head"), F.unhex(F.md5(text)).alias("text_key"),
                        (end == "").alias("blank"), F.right(end, F.lit(1)).isin(*ENDS).alias("ended"))
    both = known.withColumn("text", F.lit(None).cast("string")).withColumn("part", F.lit(1)).union(
        known.withColumn("part", F.lit(2)))
    if ids is not None:
        both = both.unionByName(ids.select("conv_id", F.lit(0).alias("part")).distinct(), allowMissingColumns=True)
    order = ["conv_id", "part", "turn", "role", "head", "text_key"]
    return both.select(*order, "text", "blank", "ended").repartition("conv_id").sortWithinPartitions(*order)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, Iterator[Turn], bool]]:
    """Each conversation with the turns that its latest row gives, and whether it ends with them."""
    own = None
    for batch in batches:
        for conv_id, part, turn, role, _, text_key, text, blank, ended in zip(*(c.to_pylist() for c in batch.columns)):
            if own is None or own.conv_id != conv_id:
                if own:
                    yield own, own.inserted(), True
                own = _Conversation(conv_id)
            if part == 1:
                own.note(turn, role, text_key, blank, ended)
            elif part == 2:
                yield own, own.edited(role, text), False
    if own:
        yield own, own.inserted(), True


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The repaired conversations of ``rows(conv_id, turn, role, text, ...)``, one row per turn.

    ``position`` counts a conversation's turns from 0. Rows are taken by turn (NULL first), then role
    and text. NULL roles and texts count as one space; rows with the same NULL ``conv_id`` are one
    conversation. A turn is blank, or repeats an earlier one's role and text, or is truncated if it
    doesn't end a sentence: blank and repeated turns are always deleted. Conversations of which
    nothing is left have no rows. A task holds one conversation's roles, never its texts.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[Turn] = []
        for _, turns, _ in _conversations(batches):
            found += turns
            if len(found) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), TURNS.types)], schema=TURNS)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), TURNS.types)], schema=TURNS)

    return _in_order(rows, None).mapInArrow(scan, "conv_id long, position long, role string, text string")


def audit_conversations(rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """What :func:`repair_conversations` finds and does, one row per conversation.

    ``gaps`` counts the turn numbers missing between the first and the last, ``blank``,
    ``duplicate`` and ``truncated`` the faulty turns, ``illegal`` the neighbours whose roles don't
    follow each other. ``audit`` has the initials of the edits (delete, insert, keep, rerole) in
    order and ``cost`` their cost. ``repaired_sha256`` is the digest of the repaired turns as
    ``role:text`` lines, taken while they pass by. Conversations in ``ids(conv_id)`` without any row
    are returned, too.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for own, turns, ended in _conversations(batches):
            for _ in turns:
                pass
            if ended:
                found.append(own.audit())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), AUDIT.types)], schema=AUDIT)

    counts = ", ".join(f"{c} long" for c in AUDIT.names[:-2])
    return _in_order(rows, ids).mapInArrow(scan, f"{counts}, audit string, repaired_sha256 string")
