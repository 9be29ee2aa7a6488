"""DataFrame transformations that turn raw transactions into scores, data marts and reports."""
