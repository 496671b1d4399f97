"""Named row rules: keep rows passing all, or list the rules a row fails."""

from pyspark.sql import Column, functions as F


def passes_all(rules: list[tuple[str, Column]]) -> Column:
    """True when every rule is true; a rule with a NULL operand fails."""
    cond = F.lit(True)
    for _, rule in rules:
        cond = cond & F.coalesce(rule, F.lit(False))
    return cond


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of failed rules, in rule order (NULL counts as failed)."""
    names = [F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules]
    return F.filter(F.array(*names), lambda x: x.isNotNull())
