"""Compile regular expressions into a single minimal deterministic finite automaton (DFA) over bytes.

Patterns are ASCII and may use literals, escapes, classes, ``.``, groups, ``(?i:...)``, ``|``, and
the quantifiers ``*``, ``+``, ``?`` and ``{m,n}``. They are compiled to a Glushkov NFA, converted to
a DFA by subset construction, and minimized by partition refinement (Moore's algorithm).
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

import numpy as np

# Safe as a text separator: this byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = 0xFF

_LANE_BYTES = 251
_REGEX_TOKEN = re.compile(
    r"\(\?i?:|\[\^?(?:\\.|[^\]\\])+\]|\\x[0-9A-Fa-f]{2}|\\.|\{\d+,?\d*\}|.", re.DOTALL
)
_QUANTIFIERS = {"*": "{0,}", "+": "{1,}", "?": "{0,1}"}

# Regex AST node: ("bytes", set of bytes), ("star", node), or ("all" or "any", list of nodes).
Node = tuple


def _parse_regex(pattern: str) -> Node:
    re.compile(pattern.encode("ascii"))
    tokens = [
        _QUANTIFIERS.get(token, token)
        for token in reversed(_REGEX_TOKEN.findall(f"({pattern})"))
    ]

    def parse_group(flags: int) -> Node:
        branches: list[list[Node]] = [[]]
        while tokens[-1] != ")":
            if tokens[-1] == "|":
                tokens.pop()
                branches.append([])
            else:
                branches[-1].append(parse_quantifier(parse_atom(flags)))
        tokens.pop()
        return "any", [("all", branch) for branch in branches]

    def parse_atom(flags: int) -> Node:
        token = tokens.pop()
        if token[0] == "(":
            return parse_group(re.IGNORECASE if token == "(?i:" else flags)
        matching_bytes = token[0] != "{" and {
            b
            for b in range(SEPARATOR)
            if re.fullmatch(token.encode(), bytes([b]), flags)
        }
        if not matching_bytes:
            raise ValueError(
                f"Anchors, look-arounds and lazy repeats are not supported: {pattern}"
            )
        return "bytes", matching_bytes

    def parse_quantifier(node: Node) -> Node:
        if tokens[-1][0] != "{":
            return node
        min_count, comma, max_count = tokens.pop()[1:-1].partition(",")
        if comma and not max_count:
            return "all", [node] * int(min_count) + [("star", node)]
        return "all", [node] * int(min_count) + [("any", [node, ("all", [])])] * (
            int(max_count or min_count) - int(min_count)
        )

    return parse_atom(re.NOFLAG)


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


class _PositionAutomaton:
    """A Glushkov NFA with one state per byte set in the patterns. State sets are stored as bitmasks."""

    def __init__(self, backward: bool):
        self._backward = backward
        self.bytes: list[set[int]] = [set(range(256))]
        self.follow = [0]

    def link(self, sources: int, targets: int) -> None:
        for position in _iter_set_bits(sources):
            self.follow[position] |= targets

    def add(self, node: Node) -> tuple[bool, int, int]:
        """Add a node and return whether it matches the empty string, plus its first and last position sets."""
        kind, content = node
        if kind == "bytes":
            position = 1 << len(self.bytes)
            self.bytes.append(content)
            self.follow.append(0)
            return False, position, position
        if kind == "star":
            _, first, last = self.add(content)
            self.link(last, first)
            return True, first, last
        if kind == "any":
            return tuple(reduce(or_, values) for values in zip(*map(self.add, content)))
        nullable, first, last = True, 0, 0
        for child_nullable, child_first, child_last in map(
            self.add, content[::-1] if self._backward else content
        ):
            self.link(last, child_first)
            first |= child_first if nullable else 0
            last = child_last | (last if child_nullable else 0)
            nullable &= child_nullable
        return nullable, first, last


@dataclass(frozen=True)
class Automaton:
    """A DFA with ``transitions`` indexed by state and byte class, and ``accepts`` by state and pattern."""

    classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    @classmethod
    def compile(
        cls, patterns: Sequence[str], *, anywhere: bool = False, backward: bool = False
    ) -> "Automaton":
        """Compile a DFA, anchored at the first byte unless ``anywhere`` is set. ``backward`` expects reversed input."""
        nfa = _PositionAutomaton(backward)
        accept_masks = []
        nfa.link(1, int(anywhere))
        for nullable, first, last in map(nfa.add, map(_parse_regex, patterns)):
            nfa.link(1, first)
            accept_masks.append(last | nullable)

        positions_by_byte = [
            sum(1 << p for p, byte_set in enumerate(nfa.bytes) if b in byte_set)
            for b in range(256)
        ]
        classes = list(dict.fromkeys(positions_by_byte))
        subsets, state_ids, transitions = [1], {1: 0}, []
        for subset in subsets:
            reachable = reduce(or_, (nfa.follow[p] for p in _iter_set_bits(subset)), 0)
            for target in (reachable & class_mask for class_mask in classes):
                if target not in state_ids:
                    state_ids[target] = len(subsets)
                    subsets.append(target)
                transitions.append(state_ids[target])
        accepts = np.array(
            [[bool(subset & mask) for mask in accept_masks] for subset in subsets],
            np.bool_,
        )
        table = np.array(transitions).reshape(len(subsets), len(classes))
        return cls(
            bytes(map(classes.index, positions_by_byte)), table, accepts, 0
        )._minimal()

    def _minimal(self) -> "Automaton":
        blocks = np.zeros(len(self.transitions), np.int64)
        num_blocks = 0
        while True:
            signatures = np.column_stack(
                [self.accepts, blocks, blocks[self.transitions]]
            )
            block_ids: dict[bytes, int] = {}
            blocks = np.array(
                [
                    block_ids.setdefault(row.tobytes(), len(block_ids))
                    for row in signatures
                ]
            )
            if len(block_ids) == num_blocks:
                representatives = np.unique(blocks, return_index=True)[1]
                return Automaton(
                    self.classes,
                    blocks[self.transitions[representatives]],
                    self.accepts[representatives],
                    int(blocks[self.start]),
                )
            num_blocks = len(block_ids)

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run speculatively in lockstep from the start state. Each
        lane is then rerun from its actual initial state until it converges with the speculative run.
        """
        num_classes = self.transitions.shape[1]
        size = len(data)
        table = (self.transitions * num_classes).astype(np.int32).ravel()
        classes = np.frombuffer(
            data.tobytes().translate(self.classes) + bytes(-size % _LANE_BYTES),
            np.uint8,
        )
        by_step = classes.reshape(-1, _LANE_BYTES).T.astype(np.int32, order="C")
        current = self.start * num_classes
        for step in by_step:
            current = step[:] = table.take(step + current)
        states = by_step.T.ravel()[:size]

        frontier = np.arange(_LANE_BYTES, size, _LANE_BYTES)
        while len(frontier):
            corrected = table[states[frontier - 1] + classes[frontier]]
            changed = corrected != states[frontier]
            states[frontier] = corrected
            frontier = frontier[changed & (frontier + 1 < size)] + 1
        return states // num_classes

    @cached_property
    def _lists(self) -> tuple[list[list[int]], list[bool], list[bool]]:
        accepting = self.accepts.any(axis=1)
        dead = ~accepting & (
            self.transitions == np.arange(len(accepting))[:, None]
        ).all(axis=1)
        return self.transitions.tolist(), accepting.tolist(), dead.tolist()

    def longest_match(self, data: memoryview, start: int, stop: int) -> int:
        """Return the end offset (at most ``stop``) of the longest match at ``start``, or ``start`` if there is none."""
        transitions, accepting, dead = self._lists
        state, end = self.start, start
        for offset in range(start, stop):
            state = transitions[state][self.classes[data[offset]]]
            if accepting[state]:
                end = offset + 1
            elif dead[state]:
                break
        return end
