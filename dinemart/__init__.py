"""Build, maintain and analyse a restaurant data mart from review-site dumps using Spark."""

__version__ = "0.1.0"
