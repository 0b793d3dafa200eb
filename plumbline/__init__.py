"""plumbline: a Spark audit of building-information-model exports.

The audit reads model elements and their parameter values, checks base points, levels,
export views, linked-model worksets, parameters and component families against the master
file and the registries, and produces explainable finding tables plus a quality scorecard per
project and design section. All projects run together as one lazy DataFrame plan.
"""

from plumbline.plans.audit import Audit
from plumbline.sources.tables import Sources, load_sources

__all__ = ["Audit", "Sources", "load_sources"]
