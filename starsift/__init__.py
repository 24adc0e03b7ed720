"""Rating analytics on Spark: load, explore, split, model, recommend and stream movie ratings."""

__version__ = "0.1.0"
