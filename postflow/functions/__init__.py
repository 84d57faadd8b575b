"""Column expressions for payloads, text and time. All of them run inside the JVM."""
