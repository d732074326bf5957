"""SHA-256 digests of the canonical forms of entire licences, with and without their titles and appendices."""

DIGESTS = {
    "Apache-2.0": """
        036b5ff6d47b44974c624da95e5bf0ac7ddfe5030e41dfa7ff8ac0c1daa9f32b
        049ae9f903110920a0e0deab654c7a1008357ac2266329206ad5f26f5a3e410e
        078fd4f3f16f239144c952ec42be9f283c37d4255b0f19fbc653f07a56b75932
        0a6b6b85603aa1f21fa441198f4a349c0ef0e38c6616f3c08e7d3fe77429c643
        134087a1ee10c488a60fcab75968d7872240e3e7e3e04daa294ef4743712693b
        1c05fca251676d1b63931ecb3122c95f59a35e5ec1b02420a22ba23e7724847b
        20da274e902831c6133ef4663316281f9ae931a346beabe0740fb34c995f767d
        2957b1f9652ca7bfee8c8a79613378d4b8bdeafb453888be79bb1fc9611f1b68
        308b671b56fb503eeb2c95c6e22c6354a075893e3b3ff55b33b29420a2fe320a
        364988e3f4b578acf6e6c0cb829ae9a7dfac6522736192020e729a31b24cf2da
        455fbe61603d62338c6617b3b07eeab657873f2ae33975a9d311550e2aedf2bc
        56e073eb7205b925efd4b1450ba42293eced47e51151dde90495cbb228397c3f
        6074c3536c43b739207170b87d1681477d0f07374ed3d862ba461334cce848e3
        61fbc4665389e7c0ddac81b452e64f62f4e33a6f5888fae5dbe153dc882c3429
        667b62a169edae7212be3c581edf5d6a1fa86c882eeef29e48612c852970f012
        6aa661403864282a4d084f1551e8149a5f1a7b5e8b05b6db8e1a8a28d0badc64
        7b093c5133bc59d2421e9dc16b7847e0068c67bc42ea47782b7304bd3c018a54
        7da6765b662928599fe1ceb6c599d483639755b7bae4c6b4047e9a5ed891b467
        801fb99edde2edec7f1dd4bf85f97ce8f8b1534d8319782762f6977db67367a9
        bbfd06c2feb287c04db993ba64d0019ae3a50f30854dda15b92e5d7b3d93530d
        d7dd8e5c661e35d656a43688fc21624b0ba52216e4c419c747129bf83780d165
        d849700f6ffe2241c4de5c4f77cc6ee7a152ddfbb1ec7385106677e743be07a7
        e6cc60f31c8b7adc42f11088ce61eb2775c6692a6d20ab70956bb703a0d4239e
        f70a2718f78121f2da77cd6afbffffbd668d7c1fd36c85a3ef121e83cb5f48fe
        fb388936c12fba660a278043424b3f9a17c6b2e536674e390813ac3d06e7e73a
        fccd588d9a02ef61880aac3c928b77e2e616a70c83ab59267de2144093917d17
        fd7202b0fa42194016dd695393f852169cccd0f654af30a948413b8d2f80e97f
    """,
    "Artistic-1.0-Perl": """
        08f1dc258c8f9e175155356aa1dd0dead8cfdec586bc1bb4c8b1452699a91702
        4eaaa9e33aeef0af0ff83ab5edac0ad421a1da9cc861c564630460107b4b772c
        faf81c9d1768c9dbe33b7207108662bb831b058d1816ce0a19b68f041d8c8bf0
    """,
    "BSD-2-Clause": """
        07009138c2c60079b5c0af517b8bd8b4b42ffc843cc131a20d92d08a8f23f9fd
        0ab44528181380371fb3cb9319cdd62cf38ed4fd817ac464ceb8a4228a0550dc
        103c98ea1dcdfdbeeec27381a3e18ee35543712a782539739ec6a31d25bc28bd
        10677e704f35e9d68ab40192dc9035db9a743691d71ad0f39d1ae44a81d27e98
        143e302a45a79647d316b211bd39569695ab5b26346d64f031e6829f4bc21840
        1717ff2b1e6acb44b4bb425448cac8096179fd05f0d9ea5a622a60d9409d56fb
        1cd2d4d633195ae0e7223a94a138f2ffeb48b5c1e6cbc2bd997dfae4cd96abd6
        1d1a3f907ac2b8e243bdf9c51f92b3a187160678cb8f29c2a3ad0df897afe642
        218f5b650f149e23f159537f8b1ab16d0ff44722e0038a34bb90a58b3442864a
        22a603ae7ca12ed32433ab981867da4735f74eae59e3da680b1fae36412f6288
        23d7258e25bd67982ccec4b5bfc05631a20f8ee5bd5fe7eb70694c100aae88d2
        2745cc0a63b844cf79449cfeb9dbecb681f38d964a1341225821c2b2e836d0d0
        2bfab67fd08a288050e6f725dc171b3e356dc50a4b04b23b6d5e27b6fe7ff639
        2c570d136b858b0a4d090e301862eacb53fb1ae2743462bf3b89e602191665f7
        2d43d7fea89b3633b95184ddd4e7d55c0d384cc18515de6da01adef25b3a8439
        2e9901df2d3cdd9b2ad2d0541a98d0ffe16ec6a54494b7837b493c08b3bde071
        33903615089fdb3ab02696d1bd92eb9580c2c7a0e0c8714aa95b0dfc1dcdb89c
        3851d34d50dcbb9256e3af58b5c99e83430619b6380f4adc9b118e7abf80bce6
        3908db6da1d6e327ee8740e2a737a39f57507fc61785579161225a8e5eaaad1e
        3938f828c79910468f483f925e6a33217162693f71035d6044cbd04dc6fd1bd5
        39a218d326b053017477f11ba35cee9d26fdac59f5656824e14e35aad6ac5ace
        39c9e16877b63be95a6bdbdcb94e74dc2cf345092c76593c68f7bbbf27253cb6
        4038c3ccd5fa8753677529584c619d7c444b612a24f5b11ee38c5af912766141
        447686a56472ea2e9713ca89034ee666e6646bd1a33eba38690cb875708663e2
        44d9b1df4a48537dceeb6713371c5b76e3f6458fbf3142f2016c81fccf3d2be9
        4a5b45ed3ca9ae854c5505a774b3659d3852be9a3412b822802b3cdbe5dc7b0a
        522ca21da6c91f518da5deae481d3ef6f116d24b0e8c08390bb4d1fd1ee3bc9c
        5d123f3d2076a6b22f7b17a92623627ef50d1584e8cf13b7d4040f1c6e8a0424
        60f16c0da00f56775f1c3d6f9311b0e5f29ed6dd2f77116f234901743ce04e48
        69cdbd21a2d990e706160e435568bdf1c22727c4ed2cab0cfaa1b78b3904ced3
        6b311f1f82b5f7b5a0cc379e40c1da2c2edd9f71c6f479c30628d8b9b27ea691
        6e6af5c4dc5cf8324bfc456da10b86a5c79241528ee3a0f84b73257ea213d1b8
        712dce7d673ff7e1550976bfd879c441ad93a2d9906c3c4ae27441d29fa3350b
        72ad5e9ff5dc473600726a1e54367c45514b6abb8cad383ef038623240b347f8
        7412f7ee502b0e1eddedab2fd96afa36a9b61c563743d2d8318ad5e460bc3264
        757641796f5809a5392a06e2ef8ece61190856ca9b6456d50797d190a665d54b
        7acc61f0bd7743a1042c6d3379cd94a4a424b18f97fc7b342a2253b92e8082dc
        7b4865c7c1bacfdeafd2966447594f21871cbe2b5848b5b8f8c1e13dd286ef2a
        7ff364231b3920929bc5aeb795343ae30f2aea77866054735ecb69e0e70f55b6
        8906363799dbe7a6aff07f665d7698ad3e34b029f09df3d473bf1118a17a2f1f
        8b28f63734bf310903015ecd26ae5c979f31743ca170703b95426d7203774453
        8c578795c7eaefda33b03bcd1b5617be4f3266067b6f02a35de87c3951efe8e2
        8e9dce55587c09da7adb0f3cfc5a8497b73e26aad978f536499fc078a7f8892c
        8ea198e457465693a5e7706de33522db1e432f04ff13660704450b27221d86cf
        8f452105ab504fc07d568e896302a1732ed4200f0fafc73675c5adcacafad940
        957c3854a3d72e069e7f5e48857ad9ab76135f14c70d60fa9ec6ef9a928d45dd
        978c7a0959159e12e72bb9af7a8f7f2ba5bf503fa86cca51bc880a09fe62789b
        986c3c3199a93b916c8f2e0aeed57819bcbdcb2cd9d99902dcc9d74b53f93a74
        a11471bc40750a21bd4508891b5626642657a09eaa0ef1ec576be7d37fe5ada8
        a15fcc0daac5f45ce67b8232a31ffb9da0dd18505ef702a3726b8d923d9971e9
        a56fee4b2f66331ed54da4950ef9c9391453fd1490b4d8ea202bc29683bcbd30
        a78184b2c67ed3906485a7e9161d724c95e04261082e06a27869e1753384b18c
        add68477e31f4c39352b96a5ed22128c47aa7c46de62e8bac51e8b390c6b215c
        aef99695204288c3828a4d0acd9e62a735a6c1781beaa3aee4aeb504f1f112db
        b02d799e391838a73a0ccc75692ba88eafccab18abbd5f907e855d22048655d4
        b265945940ccdc41492a8c56728fe75bfaf767b67d176e33b2649c7dcf426893
        b5335fc56cb06fb488859427303188fdccfe901752d74938dbb3e63c952746a4
        b7d49d651647319f38c254df78d020e1c773cbac121d97b17eb70bf3149e7233
        b9578a124b7f83b06b28da656e009d5188b5c664c402b7c018c56cfaeb24b00a
        bc1e385eb5d19c6613b84fb0a516cbaef80caefb192cf62a0c520c07f0fcab07
        bf4cd629bb8a70e349537e8ca530dc88576938ec375a2ede8054a0ebaf7ae836
        c405eb5cde9286abb5a7fedf3417c3f88d6a722bbdaac5c69de034ef6688ca65
        c5cb44b340dfa97436d18371e401686dddf3451388afa1a24c0e410cd7a38b24
        cb19805eac283bd8cea786373cc0e19cabbf15bc4cbd572dc1efb3dbd05ca91d
        cd9b30ab197f107db04da00f4378e43d4fd8ee50988ed680ff3fed81106cb1a8
        d69394be0a847fe521c89264bf2e8cf6ecfd61bb44868747d2184929f1ddf3b9
        d8273d18414549823077df21707b29ce7fb0661f8dd82fdb4b3632c3d07901fe
        d873404919cbc71e0a715d0f2bd267ca90c83465f70b71f472cd8bdf28e56585
        d9360b475bb35dc9bce111eec4d3be1faa67ed2a3a561f03ad44e73b4993919a
        db07e60b884ead81df23739c2c467c6b9fb8aca0d485806a4a2765f14b752f3b
        dfb735646da984cb814b2aab18aef097d6e575950073bd82353f618e44014642
        e05d4442cbb8a4ad92ff698ac2d7c6b95a937ca7cf59a5c6c29fb28e69f60156
        e74f02edf06350e22d771b60d0580c53e28783fd12eda06abd03dab1348bc9d9
        e90608a663ae638023eb95a6ae359f7b6b865e6237fa832c48500c4e1af035b9
        e965bfe15cdcf092706da02c38cbf69ef02a729b58c76bb3557eec7c8c198a59
        eda2ad636e738f6a26a2fea902bb734ee48c789a5b40035b8db3659bd951e5bc
        f38fa2034bf54944a35dd1ff3703481e42a97c80896b1db58621ba8ec98c2048
        f4befedc01589c90d5effeae5f64453726c8fded8e4b6fe6c36f99d303581f1f
        f9c0de945db946a0b06e8587a80b1b35b3f3e48a0f63cb64860eb4e433d32c7b
        ffa754873c41d90555a063155f2480774210362f654be12e178a3a313002cf3d
    """,
    "BSD-3-Clause": """
        002ce4b8f1abc08327f935f87bf49584f7fc46fe8139a530cb4ce445fad613c6
        007fde9b266f35183b511c8c01994581175bfdaa48438967e905c31fb50ba523
        01a830d70cda2370686f433fb952eb0b79679660be09354b37ad2a0d0ccff505
        02cbb88221e507a296bab4438d8c41fc55a45c1e486982b72971ef667bab440e
        07002ede2e559c6e97a5ba89a53d7ded83eda46c54cea64eb39745675c2aabfc
        0a6614b271dc744e5bf9bc48a15881a49dfca32f391b53668e97952e752f1bcd
        0a67c8cf8e3cc7e532a8dd801f0f5897ae039f6289ad852aa229e1a2ac78d44a
        0f4b00e6a717888a6af01dee97d72faf0f967aca58d345a5bc57dce7f9c4e399
        0fd715971b9eef40682d457e9b18f9eb0bdde1b640847b28593e4094f8871915
        1157d7738c8e4b9714da26c13a27d402141a7cfc68c80f72c30fe25698134732
        1238550805feaeec7ac6f60c2a1b7b3828c3fb1e9d9d52c718c3b75c7b5ff98e
        14c74613c04ea95836287e807ac4917f2ed4c10d2e06252eb8e6db7fe57926af
        189c3227b3453c9b65fceda8658fa77fe183c162184e1001de53b798c4683e00
        198696ab639e3e61c31abf853f4c3d8c45d70c0d325d3349b1fa4647f35dd61a
        19a4781693c27171941c3997100df63b3707e99f2135091c98fb3aba3429a921
        1e350dc6c2d8da7bca0156ae532678cbfb4baa698831489ad313d2783a9635fa
        214aa9c28152d6d77e6bebfb4a7511e677f65fdaf94b0fe9c0bb580e0eaf8997
        220781d65cabba526c5f2c828bc0b2be5176762067699c3a6a1d990c34e288e7
        326c317935b3409d9750fd4ad5326ce15c9b75d313b4baf2cb9ff54accf8d903
        33aaf48a1bc03ef399d5b9c0fc83f491c4104c082f5234085e033b8a7d558c26
        348daaa54cca85e4244c864bb00e0f61934e7873062275bcc556f83233aea3d5
        36fdcbfc8124635e7071d0ed2271bd9cac0cf975002801d50571c15dd8465554
        39bc19d2e32c4824fe446a931672e4ee8ceee7bf191f76bf6c99140b01c64550
        3f60f0cdf78f0a92c80fac67aa6cd8641363b5b786d18f78a1122a6db9a6b96b
        3f9fda3a38ba2a10f3cd564cdc6050850df3134a4134b62ec47ee467ea84fd73
        418027c022345ec370b1c9271eb22b5c5f6670ba86ef8ef468346b0236ff635c
        4e9ad430816ef99d7c5e6f810b75a4656b10387721550916a7e39572d8d9f186
        4fec7901c0764f1c632da504aa28d5de5e7e5f0783c88d1e3fd21de4f97e315d
        51d772108bb6e4c0a1d4b6c34089b05ba86e1c6f34ba03f49dc5d2e99acc7b8c
        52708ae7496bad323efc341f2b977f4deecc250729644235974381dbffa10b45
        53075742228962c7ea381b8242c64602fa32e7b8f52facb6d13ee4f9c596ddfa
        5a2a789d3e539c6419b99449d506cdb442ff86f4bc70a376a2dbf45467861f83
        5a6bdcb75ad1f31024f021a962221fed60cec42eae83569a48e7258a5a70ca3b
        5a6e7ec0b1ac1e224277a8a6d5cd7691ea38298b0308b87a7a2e539d020ed1e0
        5c5abf3bb03559846315f3d0b3bc2e8500d3fee8244289bc9f467debb5d5d8bf
        6c759e306276d443ed3b7f7d23dc9ee95b46155fe05fb8698914df90721db172
        6e5ff3a5e17bf78bc2302e3f5b9d296c357ef3a5760035e625deb6e953d1e58b
        6f5031a260c81332a40e090d5e58e0f0f98977842cb006396c5a55f924874540
        6f922c6cb2a22faa1c3d9be59103bf5dc2942321f1c76cc3b6f0772aa184826c
        7209b76c0f7f1a4eb893ebe947ccdb9c00031c458154706be049811523b50954
        73a15ef51d0f74bce7fc4d1287b8d8a639c37581de7f63863957aea115dca7da
        7504134220627f7b5b39f4b02b29fc6fad09c4b55ad1a0a2434f4a549d97e41d
        779f673d35ef269f42b1e4f79bb60b893d6c16d65d658d031ba4ab38b745f603
        7aea53c0d7a37e67b5b48bc0173358fa13cce6248e39e0f781aa1f29758b4c03
        7b3d31be6c146cd9333d28a51513235c2fcc35fddff3eb68853e448c76aa40ea
        7b57614be5d1abd5826bb4b7096a1d2f91fdc92e36f49112bf162ea0ced57045
        7c16b387b2fd67aea7403110df9457eea9844b938eda62df5f98a56797001ccf
        7c767f194fe83a647c60b692acb0d747155ff3c4c52b85acf0599e0687b9b29d
        84c781b5d7e3445d472ea78f86da8ce1f7cf3f8a699eed9e76e2fde2284fa9b6
        85a253fdca75357d8f16143d242204d0c291650df54bf470a94c229f0d848c65
        8b88fe5cd436a9a4d3e82af9529cfe2656ea0ed422a8a277c28394f0be169af5
        91ac11f4f00a65b8efdaf9acd840fb61dee7a83cdbd51b27a0939b4188201497
        9b83d3dee0616d07b82a272dd9bf5134a9f402b750f5ee6188458073b0a32ff2
        9b9ac51f5ca1f4f99ccf94a0770c77723a9b4a5eaf09e0de3f8c9ec65b1f396d
        9c07b35bff4c7723f05498d5016671e6aab167812efed57d22d711c2877f486b
        9f656e5df280f94cdedf147e3429fddf854bc7bdab0aaa1cc17d4701303177b3
        a65aa119a9ae25139c00daa069f0ba1397cbaf52bc0cb15bce536c93c866827a
        ae6aad45301e12d1d98373121950dfc948cccb6eb92451396ea67ea3c46a27b0
        afc81ee99a150bf9ad976d1b4b3bae3ec8fb30e82c7f9ec18d0048b070d2ebc8
        c0cc80e9013aae3515c93cc07d3f8ea7593e5f8fb785020bb21f9b21a99672ed
        c0f31ebf90e95e558d8248b0417e38d894a21aa6c9a420d76882de0aec2d2d7d
        c6b05108697229cffa4c3c4234c0eb8a75b86267fcaa8a540f077630d96fd010
        ca7907d36e102a9283309374bec9fd25d45bf72d9d4ad6e3f882c8520e4e3318
        ca799e073f3e5e2ad4c06cf7dd1e32c2807290c6ca0fddb7096a95815626bd44
        cc65957a28f15bbcef5b0c23770aae3bd8462cb25904250f77a812ab3b2efe15
        ceb36b0173297578925e297a5e163a7f0f988327f28c8eb9654153d4354b2598
        ceb539a14a135648f303dbe38b2f990c43786bd70c95bbbfa427010d5444ec1f
        cf77ee3d20f4076cecdb58fc53aa7204c9f5c0651621abbc85e028f5b2ffa6b4
        d1ecc0a46c23dad7f9e13b19b877e5be7ec9d2b9bb05a2dfde2e47be83438590
        d99bc901b1802af0bd898a6327beafccc15295abc9cd9b7a37f66461ac940a7c
        da336ff5d6bbb6a30ad59a0dd798c7e6e1e57d719bbb6300725786c3648c658d
        dd9c572087f92a74232343008a70468eeee08d97112450db549eb0fb33a8d29e
        e4d34334d1e19820930122c7816c18f12fa68d9d4a2a6d91f53e4567cdb02167
        e612af111b0f62aac3e107973cd804ade8a118ba3c7034d6824ebdce9852ba2e
        e651765ec94c99c2ea03cf19aceb85785d656ba08685eb0772747c296340cb54
        e74e439a0e4120562bce4a3f58259e0dcf2088a8442213bca7b0eda2832ad2eb
        eabe215ff5a2cf5b1c090915b7cabdf511f70fc79fb8fde85247ebe3038a9658
        f86ca1903a46cfbe9d9f0065bad81d6099b2de52ac9fffcf85225fe4ce9dcdbc
        f94931e221f919e6cec5ca99e0ea7da1912b2c7d805cdaee8baf508c248bc1af
        fcfaca9856c9d06723391332be070f14157dc455699d40c8852a50b70f45fada
    """,
    "BSL-1.0": """
        4f4c9e65217414246c604405ee4900201bd9f230d226fa803a0b7a1f5775bf85
        5fcf89bde8c0c2deb999f4cc626e1aebf90e80fdc5cd334dae008152ef4a1ded
        88376b33b906f9c611252122226eaa228686ae5885340c69e5c685fe59ac4b39
    """,
    "CC0-1.0": """
        4f8ab63ace774f37529081c81e2730a88143bf70e67392bd3c3701bd0a175152
        7ea83353f6a48443a673f3c4eb58917fd6c45b5b9322ba1c20fbbee6cfc5d526
        8b06561d51e14bbf7313ace191071d729a5311ba22b771e4aab6dc10a96e76e1
        96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f
        a142ae38742c8c4c35f5fa19e0a40ebfa60fc38535daf9c570ca3d7e012e1e32
        bd603030b6385d973f65493a99468780d1faae61c77a5841757efb871cc902c5
    """,
    "GFDL-1.2": """
        144fc6aa7ae47063a4efb19b4119355a758ef646efa8b0c524e21b7f3aab69f4
        1e1d2e7a43b45074699a2af0659e0bf08674ac30772331ee5101dd18aacbf893
        1f92cff668e5c6f52081cb4526fc7d00b5b262ef80bcff1e49678b20850d611e
        27d9031dcdae850339c683a87bad390eb74b94c84fbd801495d50d9dc27bab35
        424db0a2f7e048505dd14230ecb2859e3f97067578504cde371a29ea12cbe962
        45d838b07aeb7786f86ed27b1fe74c50030e88768a0d9b138d28bc30f7d1fde4
        67790db8ae76edf108b6036a37637fca43070267a2a3be61c13aae7c2bce39db
        6d16af35196a980055d26905532278624273489686163f52ad1f2f0043ad2018
        78e3db93c22e5ed0ba893c9c2a376b40c8520d95bd05559f53bd98430a5062d7
        84f3c9e8cdded0036378e7e6eb92ac6570731434d2fc46027f259264dc16501e
        88b2e8c52d544fdf9670f237b7190db52538cb6ef55275f35237fcafd2fb2bd6
        893cfaa4ed374ccd5be70e589f7549e7225d4fab41f4ed2469dd04662ec3b7db
        8f91d262a0db2a9bc342977500af974c9b5bdc17d9e95e9ca1354a529ea85451
        90900de1a383c59351db62e01ee44a1b59d434c19c4fef1fb824f49604bf1014
        9ad7db30eeb5dd6a20ca94d1f35d3fcf46c4207c3c4be4bdd65d1da60404a1f1
        b4e8c7f0b3fe6700ac46fa7f7984a7a985da4ccd0cfbfd417c05ed4c81c17c4a
        bcaf73c390ff78d5d2b473b276dad2a90ec7da4293754147ae2f9ff8c9e8a64f
        c2663cf345f4ec78e3045b1e21f067c5d24d061926c6c2392a5fc138d7d52786
        d5185e3c2e6d59cace8b0a1a1e92903aa1b1a7cf7d75091006018b5306e393f9
        ebd8f738e4910ec56954594b0636489b43995b52c5fe4d1e08d720ea313c92a0
    """,
    "GFDL-1.3": """
        21c45f7c4b7b54f608765bf750b4b4b044b4276171d2f51e409c0594009dcf99
        2b5390d3d83af70c687ba5b14fd51ebdf1f5fff2d621d63ba8e6a14d796099d4
        2eab875a288f6c69f472f28e157898d91acffdefd6b70e6106ce711671ab4034
        5523534c6386339352a5ff2f49c3cb163ed5dd8ad4fe59e6b84237586bbd43d4
        6d27261d9b26cbeb51f340978bc67bc5df0dfd889daf67df45dbfa2c61cedb8c
        6f039ec0e0211d0b80aa4102f942edcbc392bc35f3c87b760adcff62f5fcb140
        7abbb34a116d1771b62edbda69b39e668c1c523d9dc3357d5b51ee29b015dff4
        84543259843c58f0ebd3fb3149b169e803f813f034f8ee0212025a7a1e45df53
        890f89ebf1dd2bc984d0bbad4399c5a8e9fb04429a4cea8213df885268fefb5f
        8958e597f3710153184ec355fc4503dd0ffc871c13fb31d303ce834ad7837241
        9d41984f0eeaa8cd46867cc31bcf1f27214247de70aec87f4cb55a0b01c2e69c
        a283b82bde430f7ae1eb560123455b8cf1b64fe7e2824b75fb41e411e54415ae
        abcc42b343641548bb2a51c0d2746ba6280defa3b6fa7041452f852f1301e938
        b05b2bea1732c0cf884ed9806e715194592c433821b770f37f8ec58b6f5f14ea
        ccfa2750c2a3b9dae93f959cfa64078cc3a306c4a4cd4cfaf18365396202da90
        d4140b86e889ac2172b25b8dbd18ecf852e20f0899fb363e1a8e680fa63c2e78
        df92cbc3f18a69325494ad2243e20adce06cec92ffe368e09208d6da449d45a0
        e6288e752d3a233af37dd81d96129068418abe99d6a1bccfe02f85b47d8d14a5
        e676b958da2711c7643566d30bb24ad57001a807341408f6aeb62b58cb85276f
        f79bbae6635584e8094bc12f119587631549ba66775361c95290376bd327167e
    """,
    "GPL-1.0": """
        018aaaf7231e8a3c8e8a0800c7e593914a330040252f5dc554e1817d1a27f2d4
        08302eb22d7b31779d72020351d5d6f6bcf0cc2d7a6e8dd8b015450aa3a395cb
        0cbb800ade87014c0e404786f63f1b46a10bd82f3e85c9a3519e4515ea9664a5
        1ab50846e36ed0a28f141797e09d95ed25f9b464a051fe8e9c2b368ef16ab075
        1cf12f4ee3d5eab3636758cdf0edacf1e964576714dfe228f121b8772d089a70
        526a998a5f0ae9ed2e8c2dc03c12942fc9d724df13b0787dd3c80881d3688444
        530b260b79fe0b9b6a6a035c1fcc180e942d4897555b565ac9cfcd1df888e6b9
        5602e195886282e2e70886a9a6562b4421c5d89ade7051bb82f9ded288f1330e
        6089f02f08def049b918241cdcadacd59cdc4a5922bf1b9519f150bf8309b799
        6375a768fd262bf5281905a9585411d2d0fb4ea15cb08cfcba49f73fedb82abc
        6c866edf5e96276bd8a03caa50da40a46d60ff8bc06ab5412edb0319b989510d
        7361228229ea745f626c40ac22727b7a9c30b7d846119c3513bea9db98be6353
        76cd2ad4fbb2902d242daaac134f581b9b1abf06b3c2f0cbfe48f5c0d1fd09c0
        7843068060f4d9ee30736221ce49abf6cb7dafa9b775fabb47fbf0c21e05b102
        851400276fdb49c04629c16c06426696482f1354bc366d741a901e60f62473dd
        89f75ffda938e788be38679f9f83e317c2a03398fccf03ee60505d44d1bf9f70
        8f3791039a137dc41a4222725079093e91fe98d5b92a8a4c0619e88addd253c6
        8f9d6dce947f25953ed34e34c9e25510130ff15767b92a094fc6acfb2087d2b6
        914e69da0f47b4206f2e05e057061a2cd92250ad9756f105dc293d55b3700d71
        99ec8389f9607472dd97a01338ef639097da7e00ca2da749d8493ac44263873c
        abd69ec51f9a9585276cf0862ce0137008956101e4da82263897ccf93c5c9626
        ad931d2fe4d148328903d9e70ac556235281aed6426fb4cdd44720ec261fd42d
        c9090cefac7c3ce934d434e31804bdaf9da9bba1461ac41531e45be7f2b1304d
        dcac7ca0069d289b5889cda9ccbb68e9fcfcd0085a624b1519001c1d2036c531
        de54cd72d28263445d809346986024fa890bde574e23c734c9591dd7e044a5a5
        eafda7cb5e995143f4d45ef2107eb160d6856afabed7c48b1b317303bc40a7e6
        ede2a0a74e23a11ce56deeb5efcd2634ce65704de6c52c8ab1de40ac36ff61af
        fc950c23f45be4cbd4fc1ad2acb57c168d4c44f3006950d121e6755e704ac00d
        feb7efebb144a05a2c6b5fbc0293cf6ae28a0cc3c0e5f4a500289e48280fb6e7
        ffb8b2f19ca3d8a1c0c8c12812403f824694abeebbe2de513203142e1b07639f
    """,
    "GPL-2.0": """
        07f9dc67ef43f8488ad21cd89644097f06a71dca46dd84f7c712db10702b0dea
        0ca240d6e7031478d3e6b034969bd541a9ea0e89e41abd20f944967cb69203a3
        1d3015d0c95ac4c468939c7dc58e73a3f73a8592aa68d2af118ce60740773df7
        25df7c97044b16b72007a4992b1e3a31d6838aae917226453dbc3b48839e5630
        3d469a3d941cd2d7a869e55242f528679247846f2e1d11eb98586cf357744f51
        4ec89dffe0377cc5246c50718c041fe7ac1fa8e394e15fb4d1de1b1b2e7b81d4
        5868e1096578c4fa80dead02a5d495c0d937868c3b9fbe0b8ee193586bdd9a56
        5acfe4090ef5d402dfb964f9227aa9b6c6a15a790fd7af48b0530242cc30d021
        5dc340ce57afcf990536a252f807ce63e69b9f931e4c8726586e7c06f584dd08
        6191c1a85ec418178745f867dfd3c5d2230f941db78f038be2975fbd358c72e5
        633db8412bbb99b0672b664e80d260461a3f7fb1c14a45c614eb6124876ce2a7
        6d332dc4c3c5293a73c6c9da402f9bbc970b3bb1eb472f577e00580573469808
        817878957fb281b2548026a25c08b2f137e81b4387a4afd66db4ab8fbc142913
        88415939003e7aaf4301acdb318e9c77eb63467cd74412a4b9a5ae215edbf407
        95aeb819f45bf6639f460cc0ba5fa250f81764324ef35320bf76fb9f99428fc1
        98e760555ff723908d803b23140ebd264fee15e7615bf9486faa0f8f6596c34f
        a1c0de6d70f383c5d30b6992c33b90da6371017c3c77e06fa906bb0f75a37efc
        ad364d23d1d6d9eaaf9da09cc677d41bc93451b5625c31d5daa09883cbd886f8
        b6c0cac88d1c4ab1320f2eba6d8ca1b8701ea66d005555e1a7ecd05f28ddfd5b
        c4adb0f96dc9a63e0d57b1344f70d147b0f0255cfd491199356ab9e0249f08a1
        cb815d3e8d3088a53a4db94d2cd5c19fe33b7e9b53ad976e67ce64681ba6eefc
        d29e0758875acea82a77c6b68d41f9b7905d666f6cf1ce9d926a9e12aa6134ac
        e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34
        ef14ad679fd7f01d20d534955b32dea1c02082b1b02bd0445ae513b389e07339
        f6f3b3081cbe6ebe987944f6b2cd747f9303edde949c8cbe1b37044b32992f76
        f93bb514724f5287882bdd8f4e21f48d766ec781fd6cb9dfcb04ad166f83b9f8
    """,
    "GPL-3.0": """
        098a7492e8434f46ee2e1bb99568a8da7dcee4a811d7addebb95cb75503a0b45
        2accdd9cad6d7cd5b857a2d4580ffb35b9c8b4857389e33abb1c5104da1441c0
        342f704404b7392468690c0cef48c84e10ea524896509913e4288df9043926e6
        3b1adc931f5d7d290c03e24597ffdc5fa42e5ce1b0dbbd5f4d629511edfec7be
        416f8c00ad094620470c49af7b61ebf079aceb3eca44db266f9f9d17cbf40840
        423d590cbf01a00c64f67559c873e16f1803542733ebce4fa62d5d210306ff28
        4a94e55a219795e5bf2fa5cbcd229cbe5d2a8fe61fda1f7e598b0aa39906af1e
        4b48832599b5a89f8ece1a5f11ec12f908e994218f52ea235843dfd8d83119a5
        5076b11cf166c8d409bff60e8842fc1715d49bfbc5e52945d0f6f7866e815aa7
        59e3b18a3b80ad0d6a595eb2baa574e2660e02e9aa34ac9e23a27aa11e3edb92
        66446e32b498a71b2b52faab44fd4b58b26913169ea54e594bba5063956a1f42
        670e75cc2d7d4bec40833b2ff3da80b59d9599b098ec4fb0811fbdd53d4b7e3d
        72ee357ad58f2cef09ea6464603a9368ae4dcb968910ccf1897934b4e24c84b8
        7767bfce3fd1721dd0579435d01a9554374bc74c3cc16b36a1784f2cb5ecaa1e
        7df65bfbe95bc684af155f3113112d62fc87e9b0f50223e10c39ba5dfc726718
        8b6e134f4d630195e075591f209e8efa9e146eaaa557162300e7ea8d57da6b3a
        a0195216a8d9fa8d0e7635e4e8752b9aa3176629749cb9673e49b44e699cfd21
        a700ef9a30824c85306cfff3b2fbfc67435cfef60233323af5131b7a8dc1ab48
        ad0c32fb3db1267f03d22a1cecf8181632de07110e07bcccfdce247944e6e434
        b02b316be3689a0857be48e875a98788a501e4fa68afd8e52113bf28d24e5487
        c8399d201acec45d6a82f67c4f07fc274328f3dc92474a78367fdfd1769c21ed
        d16d7b20057f543b53314cdc0b55fad774c330f3754f97fb8d817c80f64c001d
        da16652d3e672f2ee5c166afc4fd14c7943324afc68cdd61d84b0013368800e5
        dcdf3b49565af6604f1c3af06dfca1286d0be85e71a332a2d8c6a2c75c5e34ac
        e8c50e0f6320e25c4685132fbdf974b771ad1b840157b196992a0a15ea82a57d
    """,
    "ISC": """
        217da0747cec63a2e734185db11cbaa819bcd9e5b83cd12f812128fffe66e26a
        23651ce8a73abaa8fad9143faad3fca843b5de6baf345008f65c453ea5685fb1
        40e6eb51c3b409d93549806b55b249c261dab149d19b56cc163624f39a08b1db
        5456fff23cf44064ff54d9d973cf8a7204e2788759d3d01ba3de38afc4515eee
        6ae81ac2e70ef9097a9ff33d0a6d712b66ac6e67bdcd1a95cf1ae7e17304ae84
        71e638daa9a9b5572892642ad3b2898d7860124998d2bff139e1f88d7dd38679
        77e9889024ef4c09ad3e65c9c303459fdde03c84e2f9d24ba9d7cebb938ff23a
        80c91bc2efd3e78116e00fde9052e737ea04907e8766e36081f7f7c856edfa95
        83381f2ba91f8b4b5a524e928f0229510a7656a35772582d1c5e0f3ac5112220
        86cadf6b8ff9a33f9f1268672376624474ebcae80a1a08747115581a22146101
        f172f90a892d869d5d840d5f4363218a9b21bdb1bd3925ba9c752d1660134fee
        fd4e450e334b5e7722a9cb4a5ef92dda5eeb172eeee17b631a720d12591461b1
    """,
    "LGPL-2.0": """
        065cecfa7bbf90f94febd9145372ba2876b264d0859aaf63bbc646b98fb8ca01
        18b2dcc50b6586932f7eab88df6725e7fbc8fc7c5dad0d9403cd24cb7a29b80d
        2e8e462009e382bad16dbcf96bd68758b9531571f1681aa500873190b58d5bfb
        45755b264e202e9dfac432e1000fd7b1ce7c00b9aea6950b99dd1ba2f0473583
        4f1621391bab8826800007ed9146ee28a9d74a3a483e0335611cd339ae0ee1ce
        4fc7c879aae2734b8e52fd1a4d7c20c0d8e37d22eeb0fe678f4da8532ee6d6f4
        528f4ff16e51705d1c16b0b6b64306b2946841bbdb862b875c6f03ab268357a9
        5478d5a745a3ab1396a1d5db25a9869a5d318700fcf78f26f687effd8e10df4a
        54a6c3821aef50c4ea766df5c9d96a2034836ea458ad32d4d67fd58efd3ea7ec
        583473fb36ebcfdda2b1d91ecddd72f1f3a7e104727ac6ccdc0dc8f72c4b3792
        583c13e2be6b7330a62a1a111c1446001ff6b6e1264b0f7ae898c171d22deaa1
        6514462c5d06786c70dc24ed7d56de1c9a8ee4ffafda0393b90790db17c5db18
        66b4416fed722b119c08a4c93164fe7e4393904ddfebd70b7c5d67f55c9c341b
        66cb480e34bc964327fe74fe3ffe832fb6ff9c9a67a1ac063d0f796ab414356d
        7030fb37175083e2115eb6f1e51e0c29e88f34fc15a492d396f4b7dd775ee952
        79322c87de02e075ebce93c63c9c1fef2a11604eff03fb85854cb6e074a726ac
        83db4c1fbbbd7cfc0e102207d586631caeb11d31d99435e50c6d59fd7499f9c3
        8465a49856c3a59a12d9fc37844635c4063fd7e105efe1231084831892337316
        a0f026f67e2376685d53f41c5343578e6f70291be348956e8f85f78d932e2cfd
        ac11177ed8b34e62a36a3234bb61336a11e2598a36dab754dd05fb3b823e69c3
        b1a70c9dcd1f8356bcf9d19805eb7f84403c12231d1bda48ef0c2d5a1f35d6bc
        ccd5f4ec3ae7c562a4bda2e0b67dc55011edd2200be28a41cbcbf21eebda4df8
        d4689245f0c71022ce729821274153c787fdebe2e92f0de1f6d3c23326a5f619
        d863dcf23bf914c882c24db8e295b8f7cedafccd1fd8993524a6eff77ff60c34
        ea58090205c30d3405e58e10ad8cfe31d730f058a36cf11b3e806be90ca05d84
    """,
    "LGPL-2.1": """
        013007c531f4f799b4aea4c683022184b23e42172b40aad434ea0d204d53e094
        021353965788e5bdb048b3995799f8cdaa279f5ba5564b2430e1846c9de93966
        1dcd4df2bb5999d910c54ea9fb1a8b73a793d74b4d1c57813891c77480e5e959
        24c3f230eb133f8691b3db6eb34c947fecf500f35bc26ec09b1e585039d9f8af
        24da916fbdf2d21a0f6242038ab9baa1e0fe225e95aeea16cba6645930c31ab2
        2ef2859ae4577e1d4a14d215abfe8c8b9f6e4ba7dca97a8b81b6c205bf62d7ad
        43f52ced39baf667ac261e19718349985989da90e961ea334b17de51f1d130c2
        5d37cd167661bf6abd2c5eec53ea35a20aea22b94d6ce569e8ff28aae4d21b8b
        651c34f3244a526ba2541f9d69d4ed35e3d889ba59c8c58d7197b0922210effb
        725c9860374b1aabcccb77a65d3a61de16069786c4e0fa2729c9ba2dc6ab9b7c
        73ac55304afe4c219acdd0cb7683daf4fe3772c9b493da4a095d93a7789311d5
        7cccf126b22e0814c62214029977a13a2cdab6e256da873fd65d5931eddf52a7
        7ff2af3b6a7ab902efc6b1beb7d73e291aea458dd202cd9f2659922e559523d4
        827c0ba8dd815a7441fe91c3331b2098760cc0b9e11f7918bfab0f8188c45b56
        9b22a0764b95d382560ef965300c6ae75b06fb8e38cbc6fb2cc4e5e417223888
        b6659a102b8fc45e3269e3e8d6af38b32286bfcaedaf0b67a50455d8d52cb5ca
        bfee6dbc12ac510d16dec2ffd789d73b647ac8c5a9ef3718b4ee68d99b4d7943
        c02e3e87b10411fb927da35523350f5ebc2a4faeb6536cf274d5589c901654d8
        d63df562239d9d21e29dd4c1f8671cb9467a285d1d3e770f864f67004c5d7851
        e33a5a828eda799d434bd55f1a939b99e35d1a6885d6d7e754f2764328a67782
        e5801f22fb2e1c107b001b551be0c7f44ae508620fb1dd45b088fb421962bdde
        e73bd4f035e699338a3ce1317afb46c236a10c82e33d755346f873a58800ff13
        e95c899d5bfc5a4c14be4caed49c3a3cd9c4f4e2fc3d4fe47321cda2e68b7022
        ed82ed17f35139d16e0b525c8f4ff1b95b811f3e235d782bf379845082c0b2fc
        f89dc22b3430fe556d1b6088660224d1a5abcd5c1b00ab89284b15d57b66403d
    """,
    "LGPL-3.0": """
        3ede7494a82fe6f9c1d0a28646ae309d51b9cc301b39d60d0de3be5c1869bd38
        64418e15c155897fbbe439ed7537ba582a8ca811fcbe9a83ae4252bc634793b9
        c028cff78f35663946f96507eb96b01c17b89bae0c1ae4b682a7f92678b9a175
        efbbf96a6b2bb7550f8e92f0221102c38c35fd66c7eaacf23e1ef66fd5808d40
    """,
    "MIT": """
        0b870dd3494ae46d02d6cdee48fc811ceb759bd50312bd6be0760b9930e95642
        45f871bea213049debb9a6530f956c0a964c3d0ec098d776356257d0059f0900
        46559ac7233556b376cbaed5c820190eaf6a55b1cf4860d0649c94a1a5b46a62
        5701bc84f57da2720e7b7d3e620615882943bc1c0423b921fd6ea302fe59f431
        7ba08475a3a8114d98088b3ef13a5c35c73fb6cc8033269196d8d4feb1d2d92e
        89c4262c4bb584d4d53679ca8fdde4dc5970b96ce57f0c483bded8d5d6f36521
        92d4dc10525ef5d80a5f2f3249e8d578b2558390e9c5ac2b48f6556424cac18d
        9a89d1a1ff736bec61379af7b8d5b8e7fb0ae0c91d45f1886ab7eeb3d578b66f
        af1716b199e1387a1d7c9da7d827c72dcc9508ff1be0e437b94dd4141a9a9573
        b394918a083200adf8c5061924bc22de28062756b62d30b8e876d73b78acef8e
        be19b7f5bceb25871ee03c587eb4b499685d59f1587b04242a99b4e6fce894da
        de6a258f35eb2691abae03f28410653cc2fc1f13bb72b09b7e1df071d37a5582
    """,
    "MPL-1.1": """
        06394c1b6ae9a917ab7323e0d6f8e9b189787a3997141b459fef20ba2ed15b10
        1868415435718f1ef3d8c7b7aad436dacc498cf0381d86c4a9a50bcb06202e23
        30333b96d2706dfcaa0b5f36c6f2bec9e974e24b8c1dc83d6dcc9c834296d1dd
        337dafc3dfeba88f6a28b9dd3bc001712188194b58ca2be9342c5f15a789c370
        3e963b80b2719c4e5f5ca05ab3d33ee35f9f6cf39c8917fa7c643ba199b12f0a
        4531ed2c3bca5061ce52fd3d2727adfd0207eaf9976fcdb4d9677bec97a71baf
        4fbf4b1f3d8cf5d05e627fcb1b0dded60f72dbb2e5c2bc5bb929a8db71982f2d
        80cd52a1836f5ea3706bd2afa402fc448999d4a22581ee62d4041bd8a08efd87
        8217a43e758eb16aa3f0166449a6e766602bbdc91577551abda87b4c6af79b00
        979f7243204c7078aaa4d4e66ddf86160e3bfb3a2d6271273e461dc82f604699
        a1b36de49a400e3d3385d5987188db954a084f9876243aa7207cd91de3f24a7b
        ab94014782ad6465964dae7b559a6e8469dac0b44e3deeceb7389f2522e55aad
    """,
    "MPL-2.0": """
        075fcdf87448c49dbad8c5f7963f0eb6907a3d8eae1b431ba2988508499ec0de
        5e5ae64f460989d24684db5a0cad70ef68cceda8ffaddc04710485b6aa930d8c
        633f89319569602c2d891cf84d0c2a5962231b6e3d8481a495a59bc7349bba8e
        6a39abb180a1aa51e088c8c31f72d486306ac49fc3f21bd267f57e92264bd545
        7e714776cc3ef9f064da1e63f5911adae2993f5c020b9cd4352ae7869bbb2436
        8f27174c93cb7f68399e5e71af858fdef9c2151b9de96b0dd9bab40a165711b3
        b397ad8fd0b3aba22546c3a47b7346ea0dce6d8234949896ca0bcf66540808e2
        c02c7f4ea38b3bfc7ea88536b4f883bf41f02c7c70304acb7b41cb0fb0322874
        c0f855aacb6ac1c86bcdd1334db61014d14898798ae14888fea5446cbb9d32e3
        cdd53e7b847888e3d88d45e8bc28ee05bf01fe75f4bc73a86bd6032cfb38a53d
        d151ac8eee0a00babadb9522c0900f1ab370b8cade6b8ab626a7a571791f6ea0
        f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a
    """,
    "Unlicense": """
        150d46e3fe3380718fd7b3ef61555e94d37b2a9de5d646a4f8cd06a8dfdb23dc
        9ceffc7334827b41e43b88145636107fd3a7ff101b195d3ff37c84c1df553594
        a3e52a2e70815e0d5cb6233ba157230192cf34a5a1c90a34fa03708135b1e863
    """,
}
