"""Business rules that turn raw profiles, payments and listening logs into per-member features."""
