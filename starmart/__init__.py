"""Spark jobs for building star schemas from wide files."""

from starmart.errors import (
    IntegrityError,
    ModelError,
    SourceError,
    StarmartError,
    TargetError,
)
from starmart.model import Dimension, Field, Star, StarModel
from starmart.operators.facts import flatten
from starmart.plans.constellation import (
    drill_across,
    read_constellation,
    replace_constellation,
)
from starmart.plans.load_files import append_files_to_star, replace_star_from_files
from starmart.plans.publish import append_to_star, read_star, replace_star
from starmart.runtime import session_builder
from starmart.sources.database import Database
from starmart.sources.warehouse import Warehouse

__all__ = [
    "Database",
    "Dimension",
    "Field",
    "IntegrityError",
    "ModelError",
    "SourceError",
    "Star",
    "StarModel",
    "StarmartError",
    "TargetError",
    "Warehouse",
    "append_files_to_star",
    "append_to_star",
    "drill_across",
    "flatten",
    "read_constellation",
    "read_star",
    "replace_constellation",
    "replace_star",
    "replace_star_from_files",
    "session_builder",
]
