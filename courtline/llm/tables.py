"""Tables that an operator writes on its way, and links between rows."""

from courtline.operators.links import components
from courtline.session import written

__all__ = ["components", "written"]
