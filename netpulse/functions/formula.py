"""Catalog KPI formulas as Spark column expressions.

A formula reads ``COUNTER#<id>`` and ``KPI#<code>`` and uses ``+ - * /``, parentheses,
comparisons, ``&&``, ``||``, ``IF(c,a,b)``, ``NVL(x,d)``, ``MIN``, ``MAX``, ``ROUND``, ``FLOOR``,
``CEILING`` and ``ABS``. ``(KPI#<code>).TimeShift(n)`` is that KPI's value n slots earlier. References are renamed to identifiers and the operators to Python's,
Python's own ``ast`` parses the result, and the tree is mapped onto built-in Spark functions. So
formulas run as JVM expressions inside whole-stage code generation, never as a per-row
interpreter. Division is ``try_divide`` (a zero divisor gives NULL), ``MIN``/``MAX`` are
``least``/``greatest`` (they skip NULLs), ``ROUND`` rounds half away from zero and a NULL
condition takes the else branch.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTER_REF = re.compile(r"COUNTER#(\d+)")
KPI_REF = re.compile(r"KPI#([A-Za-z0-9_]+)")
# Entity attribute references: #key# or #$key$#.
ATTR_REF = re.compile(r"#\$?([A-Za-z][A-Za-z0-9_]*)\$?#")


class FormulaError(ValueError):
    """A formula that cannot be translated."""


@dataclass(frozen=True)
class Formula:
    text: str
    tree: ast.Expression
    counters: tuple[int, ...]
    kpis: tuple[str, ...]
    shifts: tuple[tuple[str, int], ...] = ()


def _shift(node: ast.AST) -> tuple[str, int] | None:
    """The KPI code and number of slots of a ``TimeShift`` call; None for any other node."""
    if not (isinstance(node, ast.Call) and isinstance(node.func, ast.Attribute) and node.func.attr.upper() == "TIMESHIFT"):
        return None
    base, args = node.func.value, node.args
    if not (isinstance(base, ast.Name) and base.id.startswith("__k_")):
        raise FormulaError("TimeShift applies to one KPI: (KPI#code).TimeShift(n)")
    if len(args) != 1 or not isinstance(args[0], ast.Constant) or type(args[0].value) is not int or args[0].value < 0:
        raise FormulaError("TimeShift needs a whole number of slots")
    return base.id[4:], args[0].value


def counter_refs(text: str) -> list[int]:
    return [int(m) for m in COUNTER_REF.findall(text or "")]


def kpi_refs(text: str) -> list[str]:
    return KPI_REF.findall(text or "")


def _to_python(text: str) -> str:
    if "^" in text:
        raise FormulaError("'^' is not supported; use POW(x, y)")
    s = COUNTER_REF.sub(lambda m: f"__c_{m.group(1)}", text)
    s = KPI_REF.sub(lambda m: f"__k_{m.group(1)}", s)
    s = ATTR_REF.sub(lambda m: f"__a_{m.group(1)}", s)
    s = s.replace("&&", " and ").replace("||", " or ").replace("<>", "!=")
    s = re.sub(r"(?<![<>=!])=(?!=)", "==", s)
    s = re.sub(r"\bAND\b", " and ", s)
    s = re.sub(r"\bOR\b", " or ", s)
    s = re.sub(r"\bNOT\b", " not ", s)
    return s


def parse(text: str) -> Formula:
    """Check a formula and list its references."""
    try:
        tree = ast.parse(_to_python(text.strip()), mode="eval")
    except SyntaxError as exc:
        raise FormulaError(f"cannot read formula {text!r}: {exc.msg}") from exc
    shifts = dict.fromkeys(s for node in ast.walk(tree) if (s := _shift(node)))
    return Formula(text, tree, tuple(dict.fromkeys(counter_refs(text))), tuple(dict.fromkeys(kpi_refs(text))), tuple(shifts))


Resolver = Callable[[str, str], Column]


def _call(name: str, args: list[Column], places: int | None) -> Column:
    n = name.upper()
    if n == "IF" and len(args) == 3:
        return F.when(args[0], args[1]).otherwise(args[2])
    if n == "NVL" and len(args) == 2:
        return F.coalesce(args[0], args[1])
    if n == "MIN" and args:
        return F.least(*args) if len(args) > 1 else args[0]
    if n == "MAX" and args:
        return F.greatest(*args) if len(args) > 1 else args[0]
    if n == "ROUND" and len(args) == 1:
        return F.round(args[0], 0)
    if n == "ROUND" and len(args) == 2:
        if places is None:
            raise FormulaError("ROUND needs a literal number of places")
        return F.round(args[0], places)
    if n == "FLOOR" and len(args) == 1:
        return F.floor(args[0]).cast("double")
    if n in ("CEIL", "CEILING") and len(args) == 1:
        return F.ceil(args[0]).cast("double")
    if n == "ABS" and len(args) == 1:
        return F.abs(args[0])
    if n in ("POW", "POWER") and len(args) == 2:
        return F.pow(args[0], args[1])
    if n == "LEN" and len(args) == 1:
        return F.length(_text(args[0]))
    if n == "LEFT" and len(args) == 2:
        return F.left(_text(args[0]), args[1].cast("int"))
    if n == "RIGHT" and len(args) == 2:
        return F.right(_text(args[0]), args[1].cast("int"))
    if n == "DECTOHEX" and len(args) == 1:
        return F.hex(F.floor(args[0]).cast("bigint"))
    if n == "HEXTODEC" and len(args) == 1:
        digits = F.substring_index(_text(args[0]), ".", 1)
        return F.conv(digits, 16, 10).cast("double")
    if n == "EQUALS" and len(args) == 2:
        return _text(args[0]) == _text(args[1])
    if n == "NOT_EQUALS" and len(args) == 2:
        return _text(args[0]) != _text(args[1])
    raise FormulaError(f"unknown function {name}/{len(args)}")


def _text(c: Column) -> Column:
    """A value as text; whole numbers print without a decimal part."""
    return F.when(F.floor(c.try_cast("double")) == c.try_cast("double"),
                  c.try_cast("double").try_cast("bigint").cast("string")).otherwise(c.cast("string"))


def to_column(formula: Formula, resolve: Resolver) -> Column:
    """Build the Spark column for a parsed formula.

    ``resolve(kind, ref)`` returns the column of a counter (``kind='counter'``, ref = id text),
    of another KPI (``kind='kpi'``, ref = code), of its earlier value (``kind='shift'``, ref = code and
    number of slots with a colon between) or of an entity attribute (``kind='attribute'``).
    """

    def build(node: ast.AST) -> Column:
        if isinstance(node, ast.Expression):
            return build(node.body)
        if isinstance(node, ast.Constant) and isinstance(node.value, (int, float)) and not isinstance(node.value, bool):
            return F.lit(float(node.value))
        if isinstance(node, ast.Constant) and isinstance(node.value, str):
            return F.lit(node.value)
        if isinstance(node, ast.Name):
            if node.id.startswith("__c_"):
                return resolve("counter", node.id[4:])
            if node.id.startswith("__k_"):
                return resolve("kpi", node.id[4:])
            if node.id.startswith("__a_"):
                return resolve("attribute", node.id[4:])
            raise FormulaError(f"unknown name {node.id}")
        if isinstance(node, ast.BinOp):
            a, b = build(node.left), build(node.right)
            if isinstance(node.op, ast.Add):
                return a + b
            if isinstance(node.op, ast.Sub):
                return a - b
            if isinstance(node.op, ast.Mult):
                return a * b
            if isinstance(node.op, ast.Div):
                return F.try_divide(a, b)
            if isinstance(node.op, ast.Pow):
                return F.pow(a, b)
            if isinstance(node.op, ast.Mod):
                return F.try_mod(a, b)
            raise FormulaError(f"unsupported operator {type(node.op).__name__}")
        if isinstance(node, ast.UnaryOp):
            v = build(node.operand)
            if isinstance(node.op, ast.USub):
                return -v
            if isinstance(node.op, ast.UAdd):
                return v
            if isinstance(node.op, ast.Not):
                return ~v
            raise FormulaError("unsupported unary operator")
        if isinstance(node, ast.BoolOp):
            parts = [build(v) for v in node.values]
            out = parts[0]
            for p in parts[1:]:
                out = (out & p) if isinstance(node.op, ast.And) else (out | p)
            return out
        if isinstance(node, ast.Compare):
            left = build(node.left)
            out = None
            for op, right_node in zip(node.ops, node.comparators):
                right = build(right_node)
                if isinstance(op, ast.Eq):
                    c = left == right
                elif isinstance(op, ast.NotEq):
                    c = left != right
                elif isinstance(op, ast.Lt):
                    c = left < right
                elif isinstance(op, ast.LtE):
                    c = left <= right
                elif isinstance(op, ast.Gt):
                    c = left > right
                elif isinstance(op, ast.GtE):
                    c = left >= right
                else:
                    raise FormulaError("unsupported comparison")
                out = c if out is None else (out & c)
                left = right
            return out
        if shift := _shift(node):
            return resolve("shift", f"{shift[0]}:{shift[1]}")
        if isinstance(node, ast.Call) and isinstance(node.func, ast.Name):
            places = None
            if len(node.args) == 2 and isinstance(node.args[1], ast.Constant) and isinstance(node.args[1].value, (int, float)):
                places = int(node.args[1].value)
            return _call(node.func.id, [build(a) for a in node.args], places)
        raise FormulaError(f"unsupported syntax: {ast.dump(node)[:80]}")

    return build(formula.tree)


def as_number(c: Column) -> Column:
    """A formula result as a double (a boolean result becomes 1 or 0)."""
    return c.cast("double")


def cycle_members(graph: dict[str, set[str]]) -> set[str]:
    """Codes that reach themselves through references (members of a reference cycle)."""
    members = set()
    for start in graph:
        stack, seen = list(graph.get(start, ())), set()
        while stack:
            k = stack.pop()
            if k == start:
                members.add(start)
                break
            if k in seen or k not in graph:
                continue
            seen.add(k)
            stack.extend(graph[k])
    return members


def dependency_layers(graph: dict[str, set[str]]) -> tuple[list[list[str]], set[str]]:
    """Order KPI codes so each comes after the KPIs it reads, and list the rejected codes.

    ``graph`` maps a code to the codes it references. Members of a reference cycle are rejected;
    a formula that merely reads a rejected or unknown code still runs and reads NULL there.
    """
    rejected = cycle_members(graph)
    remaining = {k: (set(v) & set(graph)) - rejected for k, v in graph.items() if k not in rejected}
    layers: list[list[str]] = []
    done: set[str] = set()
    while remaining:
        ready = sorted(k for k, deps in remaining.items() if deps <= done)
        layers.append(ready)
        done.update(ready)
        for k in ready:
            remaining.pop(k)
    return layers, rejected
