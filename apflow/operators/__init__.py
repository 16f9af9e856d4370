"""Invoice analyses as ``DataFrame -> DataFrame`` operators over typed invoices."""
