"""Send Python functions to executors by value.

Functions handed to ``mapInPandas`` / ``applyInPandas`` / pandas UDFs are
normally pickled by reference to their module, so every executor would need
that module importable. Registering the module for pickling by value ships its
code with the task instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(*funcs_or_modules) -> None:
    for f in funcs_or_modules:
        name = f if isinstance(f, str) else getattr(f, "__module__", None) or getattr(f, "__name__", None)
        module = sys.modules.get(name)
        if module is None or name == "__main__" or name.startswith("pyspark"):
            continue
        try:
            cloudpickle.register_pickle_by_value(module)
        except ValueError:
            pass
