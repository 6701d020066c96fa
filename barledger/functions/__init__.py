"""Column expressions of the ledger's rules; all run inside the JVM."""
