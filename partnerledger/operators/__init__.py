"""DataFrame transformations: skew-safe primitives and the business logic built on them."""
