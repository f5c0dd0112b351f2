"""DataFrame transformations that do not depend on the current time.

``joins``, ``sequences``, ``ranking``, ``proximity`` and ``components`` are generic building blocks
that handle skewed keys. The other modules use them to implement the air-quality
business logic.
"""
