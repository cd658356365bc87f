"""Column expressions shared by the operators. All are built-in Spark expressions."""

from ledgerlens.functions.numeric import money_sum, round_half_even, lerp
from ledgerlens.functions.hashing import uniform

__all__ = [
    "money_sum", "round_half_even", "lerp",
    
    
    
    "uniform",
]
