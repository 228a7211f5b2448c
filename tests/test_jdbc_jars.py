"""Tests for a JDBC driver that is available only through ``spark.jars``."""

import shutil
import subprocess
import sys
import zipfile
from pathlib import Path

import pytest

# Test-only JDBC driver that delegates jdbc:relay: URLs to embedded Derby.
RELAY_DRIVER_SOURCE = """
import java.sql.*;
import java.util.Properties;

public class Relay implements Driver {
    public boolean acceptsURL(String url) { return url.startsWith("jdbc:relay:"); }
    public Connection connect(String url, Properties info) throws SQLException {
        return acceptsURL(url) ? DriverManager.getConnection(url.replace("relay", "derby")) : null;
    }
    public DriverPropertyInfo[] getPropertyInfo(String url, Properties info) { return null; }
    public int getMajorVersion() { return 1; }
    public int getMinorVersion() { return 0; }
    public boolean jdbcCompliant() { return false; }
    public java.util.logging.Logger getParentLogger() { return null; }
}
"""

CLIENT_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from spanhouse import JdbcStore, build_session

spark = build_session("jars", {"spark.master": "local[1]", "spark.jars": "relay.jar"})
store = JdbcStore(spark, "jdbc:relay:memory:db;create=true", None, {"driver": "Relay"}, 2)
store.append("numbers", spark.range(3))
print(store.tables(), sorted(row.id for row in store.read("numbers").collect()))
"""


@pytest.mark.skipif(shutil.which("javac") is None, reason="needs a Java compiler")
def test_jdbc_store_loads_driver_from_spark_jars(tmp_path):
    (tmp_path / "Relay.java").write_text(RELAY_DRIVER_SOURCE)
    subprocess.run(["javac", "Relay.java"], cwd=tmp_path, check=True, timeout=300)
    with zipfile.ZipFile(tmp_path / "relay.jar", "w") as jar:
        jar.write(tmp_path / "Relay.class", "Relay.class")
    command = [sys.executable, "-c", CLIENT_SCRIPT, str(Path(__file__).parents[1])]
    output = subprocess.check_output(command, cwd=tmp_path, text=True, timeout=600)
    assert output.splitlines()[-1] == "['numbers'] [0, 1, 2]"
