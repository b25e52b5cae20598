"""Synthetic conversations and a reference repair implementation that exhaustively searches edit sequences."""

import hashlib
import re
from functools import cache
from itertools import groupby, pairwise

from strikemood.llm.turn_edits import EditCosts

SCHEMA = "conv_id long, turn long, role string, text string"
VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")


def group_sorted_turns(rows):
    """Yield each conversation ID with its sorted turns as ``(turn, role, text, defect)`` tuples."""
    filled_rows = [
        (*row[:2], *(" " if value is None else value for value in row[2:]))
        for row in rows
    ]
    filled_rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1] is not None,
            row[1] or 0,
            *row[2:],
        )
    )
    for conv_id, conv_rows in groupby(filled_rows, key=lambda row: row[0]):
        seen, turns = set(), []
        for _, turn, role, text in conv_rows:
            last_char = text.rstrip(" \t\n\v\f\r")[-1:]
            defects = {
                "blank": not last_char,
                "duplicate": (role, text) in seen,
                "truncated": last_char not in ".!?",
            }
            turns.append(
                (
                    turn,
                    role,
                    text,
                    next((name for name in defects if defects[name]), None),
                )
            )
            seen.add((role, text))
        yield conv_id, turns


def find_min_cost_repair(turns, costs=EditCosts()):
    """Return the minimum ``(cost, audit, repaired turns)`` over all edit sequences that give a valid role order."""

    @cache
    def repair_suffix(index, role_prefix, n_inserted):
        # Collapse repeated user-assistant pairs, since they don't affect which roles may follow.
        role_prefix = re.sub("(ua)+", "ua", role_prefix)
        if not any(
            VALID_ROLE_PATTERN.fullmatch(role_prefix + suffix)
            for suffix in ("", "a", "ua")
        ):
            return None
        candidates = (
            [(0, "", ())]
            if index == len(turns) and VALID_ROLE_PATTERN.fullmatch(role_prefix)
            else []
        )
        edits = [
            ("I", costs.insert, role, "")
            for role in ("user", "assistant")
            if n_inserted < 3
        ]
        if index < len(turns):
            _, role, text, defect = turns[index]
            truncation_cost = costs.truncated if defect == "truncated" else 0
            edits.append(("D", costs.delete, None, None))
            if defect not in ("blank", "duplicate"):
                edits += [("K", truncation_cost, role, text)]
                edits += [
                    ("R", costs.rerole + truncation_cost, new_role, text)
                    for new_role in ("user", "assistant")
                ]
        for edit, cost, role, text in edits:
            role_initial = "" if edit == "D" else role[:1] or "?"
            if suffix := repair_suffix(
                index + (edit != "I"),
                role_prefix + role_initial,
                n_inserted + 1 if edit == "I" else 0,
            ):
                candidates.append(
                    (
                        cost + suffix[0],
                        edit + suffix[1],
                        ((role, text),) * (edit != "D") + suffix[2],
                    )
                )
        return min(candidates, default=None)

    return repair_suffix(0, "", 0)


def expected_reports(rows, costs=EditCosts()):
    for conv_id, turns in group_sorted_turns(rows):
        turn_numbers = {turn[0] for turn in turns} - {None}
        defects = [turn[3] for turn in turns]
        cost, audit, repaired = find_min_cost_repair(turns, costs)
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(defects.count, ("blank", "duplicate", "truncated")),
            sum(
                prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
                for prev, curr in pairwise(turns)
            ),
            cost,
            audit,
            hashlib.sha256(
                "\n".join(f"{role}:{text}" for role, text in repaired).encode()
            ).digest(),
        )


def make_malformed_turns(rng, n_conversations, max_turns):
    """Generate turns with wrong, unknown or null roles, tied or null numbers, and blank, truncated or duplicate text."""
    roles = ["user", "assistant"] * 5 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    edge_case_texts = ["Yes!", "Größe?\n", "cut off", "ends.\u00a0", " \t", "", None]
    rows = []
    for conv_id in [None, *range(1, n_conversations)]:
        for turn in range(rng.randint(1, max_turns)):
            text = rng.choice([f"Point {turn}."] * 8 + edge_case_texts)
            turn_number = rng.choice([2 * turn] * 8 + [2 * turn + 2, None])
            rows += [(conv_id, turn_number, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [2]
            )
    return rows
