"""Validate and register organisational units (four levels) and spaces (building, floor, area)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.rules import (
    Rule,
    any_of,
    first_failure_code,
    has_missing_required,
    violates_domain,
    sql_list,
    too_long,
)
from vitrina.operators.constraints import flag_orphans
from vitrina.operators.reach import prune_by_batch_keys
from vitrina.operators.skew import skew_join
from vitrina.plans.intake import Job, Outcome, to_stored_rows, run_job
from vitrina.schema.domains import SPACE_TYPES, UNIT_LEVELS
from vitrina.schema.tables import IS_SPACE, IS_UNIT, MUSEUMS, STRUCTURE
from vitrina.sources.dataset import Dataset, Source
from vitrina.sources.scratch import checkpoint

PARENT_KEY = ["id_jerarquia_museo", "id_jerarquia_estructura"]
PARENT_KEY_ALIASES = [
    "id_museo AS id_jerarquia_museo",
    "id_estructura AS id_jerarquia_estructura",
]


@dataclass(frozen=True)
class _HierarchySpec:
    """A hierarchy's row filter, node type column, depth and rules, which can use ``parent_kind``."""

    scope: str
    kind: str
    depth: int
    rules: tuple[Rule, ...]


_IS_ROOT = "id_jerarquia_estructura IS NULL"
_IS_SELF_PARENT = (
    "id_jerarquia_museo = id_museo AND id_jerarquia_estructura = id_estructura"
)
_PARENT_MISSING = "id_jerarquia_estructura IS NOT NULL AND parent_kind IS NULL"
_IS_ONE_LEVEL_BELOW_PARENT = any_of(
    f"parent_kind = '{parent}' AND nivel = '{child}'"
    for parent, child in pairwise(UNIT_LEVELS)
)

_UNIT_HIERARCHY = _HierarchySpec(
    IS_UNIT,
    kind="nivel",
    depth=len(UNIT_LEVELS),
    rules=(
        ("self_parent", _IS_SELF_PARENT),
        ("parent_required", f"{_IS_ROOT} AND nivel <> '{UNIT_LEVELS[0]}'"),
        ("parent_missing", _PARENT_MISSING),
        (
            "bad_level",
            f"parent_kind IS NOT NULL AND nivel IS NOT NULL AND NOT {_IS_ONE_LEVEL_BELOW_PARENT}",
        ),
        ("bad_level", f"parent_kind NOT IN {sql_list(UNIT_LEVELS)}"),
    ),
)

_SPACE_HIERARCHY = _HierarchySpec(
    IS_SPACE,
    kind="tipo",
    depth=len(SPACE_TYPES),
    rules=(
        ("self_parent", _IS_SELF_PARENT),
        ("other_museum", f"NOT ({_IS_ROOT}) AND id_jerarquia_museo <> id_museo"),
        ("parent_required", f"{_IS_ROOT} AND tipo <> 'edificio'"),
        ("address_not_allowed", "direccion IS NOT NULL AND tipo <> 'edificio'"),
        ("parent_missing", _PARENT_MISSING),
        ("floor_expected", "parent_kind = 'edificio' AND tipo <> 'piso'"),
        ("area_expected", "parent_kind = 'piso' AND tipo <> 'area seccion'"),
        ("parent_is_leaf", "parent_kind = 'area seccion'"),
    ),
)


def check_org_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Validate every unit, stored or pending, against the stored hierarchy.

    A unit must be exactly one level below its parent, which may be in another museum. All children
    of a parent with an unrecognised level are rejected, even those with a null level.
    """
    return _validate_hierarchy(Dataset(spark, source), _UNIT_HIERARCHY)


def check_space_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Validate every space, stored or pending, against the stored hierarchy.

    Buildings contain floors and floors contain areas, all in the same museum. Only a building may
    have an address.
    """
    return _validate_hierarchy(Dataset(spark, source), _SPACE_HIERARCHY)


def register_org_units(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Add pending units to their museum's hierarchy, under a stored or previously accepted parent."""
    validated = run_job(spark, REGISTER_ORG_UNITS, source, output, inbox).verdicts()
    return validated.select("id_estructura", "id_museo", "reject_code")


def register_spaces(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Add pending spaces to their museum's hierarchy, under a stored or previously accepted parent."""
    validated = run_job(spark, REGISTER_SPACES, source, output, inbox).verdicts()
    return validated.select("id_estructura", "id_museo", "reject_code")


def _validate_hierarchy(db: Dataset, tree: _HierarchySpec) -> DataFrame:
    nodes = db.rows(STRUCTURE).filter(tree.scope)
    parents = nodes.filter("NOT pendiente").selectExpr(
        *PARENT_KEY_ALIASES, f"{tree.kind} AS parent_kind"
    )
    reject_code = first_failure_code(*tree.rules).alias("reject_code")
    return nodes.join(parents, PARENT_KEY, "left").select(
        "id_estructura", "pendiente", reject_code
    )


def _process_requests(
    db: Dataset, requests: DataFrame, tree: _HierarchySpec
) -> Outcome:
    """Validate requests assuming their parents are accepted, then propagate rejections to descendants.

    A request that passes the initial check is one level below its parent, so the depth of the
    hierarchy bounds the number of propagation steps.
    """
    stored = prune_by_batch_keys(
        db.stored(STRUCTURE).filter(tree.scope), requests, "id_museo"
    )
    requests = requests.withColumn("id_jerarquia_museo", F.col("id_museo"))
    rules = (
        ("too_long", too_long(STRUCTURE)),
        *tree.rules,
        ("required", has_missing_required(STRUCTURE)),
        ("domain", violates_domain(STRUCTURE)),
        ("orphan", "orphan"),
    )
    parents = stored.unionByName(requests).selectExpr(
        *PARENT_KEY_ALIASES,
        f"{tree.kind} AS parent_kind",
        "pendiente AS parent_pending",
    )
    candidates = skew_join(
        flag_orphans(requests, STRUCTURE, {MUSEUMS.name: db.stored(MUSEUMS)}),
        parents,
        PARENT_KEY,
        where="NOT parent_pending OR id_jerarquia_estructura < id_estructura",
    )
    candidates = checkpoint(
        candidates.withColumn(
            "fails", F.expr(any_of(condition for _, condition in rules))
        )
    )

    rejected_keys = frontier = candidates.filter("fails").selectExpr(
        *PARENT_KEY_ALIASES
    )
    dependents = candidates.filter("parent_pending AND NOT fails")
    for _ in range(tree.depth):
        frontier = dependents.join(frontier, PARENT_KEY, "left_semi").selectExpr(
            *PARENT_KEY_ALIASES
        )
        rejected_keys = rejected_keys.unionByName(frontier)

    validated = checkpoint(
        candidates.join(
            rejected_keys.withColumn("parent_failed", F.lit(True)), PARENT_KEY, "left"
        )
        .withColumn("parent_kind", F.expr("if(parent_failed, NULL, parent_kind)"))
        .select(*STRUCTURE.columns, first_failure_code(*rules).alias("reject_code"))
    )
    return Outcome(validated, {STRUCTURE.name: to_stored_rows(validated, STRUCTURE)})


REGISTER_ORG_UNITS = Job(
    "register_org_units",
    STRUCTURE,
    partial(_process_requests, tree=_UNIT_HIERARCHY),
    IS_UNIT,
)
REGISTER_SPACES = Job(
    "register_spaces",
    STRUCTURE,
    partial(_process_requests, tree=_SPACE_HIERARCHY),
    IS_SPACE,
)
