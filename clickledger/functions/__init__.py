"""Column expressions shared by the operators. All use Spark built-ins and run entirely in the JVM."""
