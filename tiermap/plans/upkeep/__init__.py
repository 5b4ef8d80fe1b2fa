"""Ad hoc maintenance jobs for stored data: releases, migrations, purges and rebuilds."""
