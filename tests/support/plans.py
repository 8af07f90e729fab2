"""All plans and their reference SQL queries, keyed by plan name."""

from importlib import import_module

from tidewire.cli import all_plans

PLANS = all_plans()

SQL = {
    name: statement
    for name, plan in PLANS.items()
    if (
        statement := getattr(
            import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}
