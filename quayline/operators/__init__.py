"""DataFrame transformations that are independent of storage paths and compose with ``df.transform``."""
