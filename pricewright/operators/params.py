"""Shared ``Param`` helpers for the library's Spark ML estimators and models."""

from collections.abc import Callable
from typing import Any

from pyspark.ml.param import Param, Params


def param(name: str, doc: str, type_converter: Callable[[Any], Any]) -> Param:
    """Declare a class-level Spark ML ``Param``."""
    return Param(Params._dummy(), name, doc, type_converter)


class KeywordParams(Params):
    """Mixin that sets params from keyword arguments. Passing None keeps the default."""

    def __init__(self, **values: Any):
        super().__init__()
        self._setDefault(**self._defaults())
        self._set(
            **{name: value for name, value in values.items() if value is not None}
        )

    def _defaults(self) -> dict[str, Any]:
        return {}
