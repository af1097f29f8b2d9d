"""Business logic, implemented as DataFrame transformations that write no output tables."""
