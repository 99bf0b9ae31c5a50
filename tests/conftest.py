import os
import sys

HERE = os.path.dirname(os.path.abspath(__file__))
if HERE not in sys.path:
    sys.path.insert(0, HERE)

from session_fixtures import data_root, spark

__all__ = ["data_root", "spark"]
