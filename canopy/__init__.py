"""canopy: classification trees and random forests as Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame. Training grows
all trees of all fit groups level by level with aggregations and windows;
scoring walks all trees of a model in one pass; randomness is a keyed hash of a
seed and row keys, so results never depend on partitioning.
"""
from canopy.trees import fit, predict

__all__ = ["fit", "predict"]
__version__ = "0.1.0"
