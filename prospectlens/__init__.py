"""prospectlens: fundraising prospect analytics on Spark.

Conform five raw CRM extracts (people, gifts, interactions, outside giving,
gift-officer assignments), summarise each person, score attachment
(affinity) and outside generosity (propensity), grade the population into
quartiles and produce outreach lists and giving reports - all as DataFrame
functions that Spark plans and distributes.
"""

from .config import DEFAULT_CONFIG, ModelConfig

__all__ = ["DEFAULT_CONFIG", "ModelConfig"]
