"""Exclude the test-only ``*_sql`` modules from the installed package."""

from setuptools import setup
from setuptools.command.build_py import build_py


class BuildWithoutSqlModules(build_py):
    def find_package_modules(self, package, package_dir):
        modules = super().find_package_modules(package, package_dir)
        return [module for module in modules if not module[1].endswith("_sql")]


if __name__ == "__main__":
    setup(cmdclass={"build_py": BuildWithoutSqlModules})
