"""Brute-force reference implementations of the identity, similarity and attribution rules."""

from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from decimal import Decimal
from itertools import combinations


def normalize_text(text: str | None) -> str | None:
    return (text or "").strip(" ").upper() or None


def compact(text: str | None) -> str | None:
    return normalize_text((text or "").replace("-", "").replace(" ", ""))


def normalized_full_name(person: dict) -> str | None:
    first = normalize_text(person["first_name"])
    last = normalize_text(person["last_name"])
    return first and last and f"{first} {last}"


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    previous_costs[j] + (left_char != right_char),
                    previous_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def jaccard(left: str, right: str) -> float:
    left_trigrams, right_trigrams = (
        {text[start : start + 3] for start in range(len(text) - 2)}
        for text in (left, right)
    )
    return len(left_trigrams & right_trigrams) / max(
        len(left_trigrams | right_trigrams), 1
    )


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def shared_identifier_pairs(
    identifiers: dict[Hashable, list[tuple]], max_holders: float
) -> list[tuple]:
    holder_counts = Counter(
        identifier
        for record_identifiers in identifiers.values()
        for identifier in record_identifiers
    )
    valid_identifiers = {
        identifier
        for identifier, count in holder_counts.items()
        if None not in identifier and count <= max_holders
    }
    return [
        (left, right)
        for left, right in combinations(identifiers, 2)
        if valid_identifiers & set(identifiers[left]) & set(identifiers[right])
    ]


def _is_nonempty_match(left, right) -> bool:
    return bool(left) and left == right


def resolve_identity(chart: dict, accounts: Sequence[dict]) -> tuple:
    """Return the expected identity resolution row for one patient chart."""

    def matches_birth_date(account: dict) -> bool:
        return _is_nonempty_match(chart["date_of_birth"], account["date_of_birth"])

    def matches_last_name(account: dict) -> bool:
        return _is_nonempty_match(
            normalize_text(chart["last_name"]), normalize_text(account["last_name"])
        )

    def fuzzy_matches_name(account: dict) -> bool:
        names = normalized_full_name(chart), normalized_full_name(account)
        return all(names) and edit_distance(*names) <= 2

    def normalize_ssn(person: dict) -> str:
        return (normalize_text(person["ssn"]) or "").replace("-", "")

    rules = [
        (
            "Exact_MRN",
            "1.00",
            lambda account: _is_nonempty_match(
                normalize_text(chart["mrn"]), normalize_text(account["patient_number"])
            ),
        ),
        (
            "DOB_Name",
            "0.80",
            lambda account: matches_birth_date(account) and matches_last_name(account),
        ),
        (
            "SSN",
            "0.80",
            lambda account: _is_nonempty_match(
                normalize_ssn(chart), normalize_ssn(account)
            ),
        ),
        (
            "Fuzzy_Match",
            "0.50",
            lambda account: matches_birth_date(account) and fuzzy_matches_name(account),
        ),
    ]
    for method, confidence, predicate in rules:
        if matched_keys := [
            account["patient_key"] for account in accounts if predicate(account)
        ]:
            outcome = (
                "review"
                if len(matched_keys) > 1 or method == "Fuzzy_Match"
                else "linked"
            )
            return (
                chart["patient_id"],
                min(matched_keys),
                method,
                Decimal(confidence),
                len(matched_keys),
                outcome,
            )
    return chart["patient_id"], None, None, None, 0, "exception"


def attribute_claims(orders: Iterable[tuple], claims: Iterable[tuple]) -> list[tuple]:
    """Greedily match each order (day, number, key) to the earliest eligible unmatched claim (day, id, key)."""
    unmatched_claims = sorted(claims)
    attributions = []
    for order_date, order_number, key in sorted(orders):
        claim = next(
            (
                claim
                for claim in unmatched_claims
                if claim[2] == key and 0 <= (claim[0] - order_date).days <= 180
            ),
            None,
        )
        if claim:
            unmatched_claims.remove(claim)
            attributions.append(
                (
                    order_number,
                    key,
                    order_date,
                    claim[1],
                    claim[0],
                    (claim[0] - order_date).days,
                )
            )
        else:
            attributions.append((order_number, key, order_date, None, None, None))
    return attributions
