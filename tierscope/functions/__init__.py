"""Column expressions for object keys, timestamps, parsing and pricing. All run in the JVM, without Python UDFs."""
