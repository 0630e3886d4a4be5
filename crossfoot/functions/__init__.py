"""Column expressions for text, money and dates. All run in the JVM, without Python UDFs."""
