"""Generic DataFrame transformations with no hard-coded table or business column names.

They are designed for skewed keys: they pre-aggregate before shuffling, join through ``joins``, and use
window functions or collected lists only over groups of bounded size.
"""
